"""Array views of text batches for vectorized byte- and word-level processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays take tens of bytes per input byte; this chunk size keeps them CPU cache-friendly.
CHUNK_BYTES = 1 << 19

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets delimiting each text."""
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )
    bounds = bounds[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. A longer text gets its own slice."""
    _, bounds = to_flat_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty_runs = np.flatnonzero(np.diff(bounds))
    sums[non_empty_runs] = np.add.reduceat(values, bounds[non_empty_runs], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is True for ``members``."""
    return np.isin(np.arange(256), list(members))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function that spreads values evenly over all 64 bits."""
    values = values.astype(np.uint64, copy=False) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


class SpanHasher:
    """Polynomial hasher for spans of ``data``. Suits features and filters, not exact equality checks."""

    def __init__(self, data: np.ndarray) -> None:
        self._inverses = np.full(len(data) + 1, _HASH_BASE_INVERSE, np.uint64).cumprod()
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), _HASH_BASE, np.uint64).cumprod() * data,
            out=self._sums[1:],
        )

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hash64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        )


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, text_bounds: np.ndarray, gaps: np.ndarray | None = None
    ) -> Words:
        """Split each text into words. ``gaps`` is a mask of separator bytes and defaults to whitespace."""
        gaps = is_blank(data) if gaps is None else gaps
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = gaps[1:] | gaps[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~gaps)
        ends = np.flatnonzero(is_boundary[1:] & ~gaps) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    def to_arrow(self) -> pa.Array:
        """Return the words of all texts as a single binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def pack_by_bucket(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack records into one row of list columns per ``bucket``, preserving order within each bucket.

    Shuffling packed rows avoids Spark's per-row overhead, which would dominate for records of a few bytes.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bucket_starts = np.flatnonzero(run_starts(buckets))
    bounds = pa.array(np.append(bucket_starts, len(buckets)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, pa.array(values).take(order))
        for name, values in columns.items()
    }
    return pa.RecordBatch.from_pydict(
        {"bucket": buckets[bucket_starts], **list_columns}
    )


def unpack_column(table: pa.Table, column: str) -> pa.Array:
    """Flatten a list column produced by :func:`pack_by_bucket`."""
    return table[column].combine_chunks().flatten()
