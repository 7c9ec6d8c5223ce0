"""Serialise integer columns into compressed payloads for shuffles with one record per token."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from scoreflow.llm.texts import (
    to_binary_array,
    lengths_to_bounds,
    to_flat_bytes,
    run_starts,
)

# Each payload holds the records shuffled between one block of texts and one bucket of keys.
PAYLOAD_SCHEMA = "block long, bucket long, parcel binary"

_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "parcel": pa.binary()}
)
_COLUMN, _PLANE = "<IB", "<I"
_COMPRESSION_THRESHOLD = 128


def pack(*columns: np.ndarray) -> bytes:
    """Serialise columns, compressing each byte plane separately because high-order bytes rarely vary."""
    parts, codec = [], pa.Codec("zstd")
    for column in columns:
        can_downcast = column.min(initial=0) >= 0
        column = np.ascontiguousarray(
            column,
            np.min_scalar_type(column.max(initial=0)) if can_downcast else np.int64,
        )
        parts.append(struct.pack(_COLUMN, len(column), column.itemsize))
        if len(column) < _COMPRESSION_THRESHOLD:
            parts.append(column.tobytes())
            continue
        for plane in np.ascontiguousarray(
            column.view(np.uint8).reshape(len(column), -1).T
        ):
            data = codec.compress(plane, asbytes=True)
            parts += [struct.pack(_PLANE, len(data)), data]
    return b"".join(parts)


def columns_in(parcel: pa.Scalar) -> Iterator[np.ndarray]:
    """Yield the columns serialised by :func:`pack`, each in the compact dtype it was stored in."""
    reader = pa.BufferReader(parcel.as_buffer())
    codec = pa.Codec("zstd")
    while header := reader.read(struct.calcsize(_COLUMN)):
        length, width = struct.unpack(_COLUMN, header)
        dtype = np.int64 if width == 8 else f"u{width}"
        if length < _COMPRESSION_THRESHOLD:
            yield np.frombuffer(reader.read(length * width), dtype)
            continue
        values = np.empty((length, width), np.uint8)
        for plane_index in range(width):
            data = reader.read(
                *struct.unpack(_PLANE, reader.read(struct.calcsize(_PLANE)))
            )
            values[:, plane_index] = np.frombuffer(
                codec.decompress(data, length), np.uint8
            )
        yield values.view(dtype).ravel()


def unpack(table: pa.Table) -> list[np.ndarray]:
    """Deserialise one or more payloads and concatenate their corresponding columns."""
    return [np.concatenate(parts) for parts in zip(*map(columns_in, table["parcel"]))]


def words_to_columns(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert words to a column of lengths and a column of concatenated bytes."""
    data, bounds = to_flat_bytes(words)
    return np.diff(bounds), data


def words_from_columns(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Rebuild words from the output of :func:`words_to_columns`."""
    return to_binary_array(data, lengths_to_bounds(lengths))


def build_payload_table(
    blocks: object, buckets: object, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {"block": blocks, "bucket": buckets, "parcel": payloads}, _PAYLOAD_ARROW_SCHEMA
    )


def partition_into_payloads(
    block: int,
    hashes: np.ndarray,
    n_buckets: int,
    *columns: np.ndarray,
    words: pa.Array | None = None,
) -> pa.Table:
    """Pack one payload per hash bucket, preserving record order; ``words`` become its last two columns."""
    bucket_ids = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    payloads = [
        pack(
            *(column.take(rows) for column in columns),
            *(() if words is None else words_to_columns(words.take(rows))),
        )
        for rows in np.split(order, starts)[1:]
    ]
    return build_payload_table(
        [block] * len(starts), bucket_ids[order[starts]].astype(np.int64), payloads
    )
