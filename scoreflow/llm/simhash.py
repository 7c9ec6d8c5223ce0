"""Cluster near-duplicates by SimHash fingerprint, pruning candidates with the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scoreflow.llm.components import find_connected_components
from scoreflow.llm.frames import (
    broadcast_if_small,
    document_key,
    skew_aware_join,
    temp_column_name,
    with_text_columns,
)
from scoreflow.llm.pigeonring import CellSearch, Ring
from scoreflow.llm.texts import (
    Words,
    ascii_lower,
    lengths_to_bounds,
    to_flat_bytes,
    bounds_to_run_ids,
    run_starts,
)
from scoreflow.session import reliable_checkpoint

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined shingle and each text's bounds in that array."""
    data, text_bounds = to_flat_bytes(texts)
    words = Words.split(ascii_lower(data), text_bounds)
    word_list = pa.LargeListArray.from_arrays([0, len(words.starts)], words.to_arrow())
    joined = pc.binary_join(word_list, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_offsets = lengths_to_bounds(words.ends - words.starts + 1)

    n_words = np.diff(words.bounds)
    bounds = lengths_to_bounds(np.maximum(n_words - width + 1, n_words > 0))
    text_idx = bounds_to_run_ids(bounds)
    first_word_idx = np.arange(len(text_idx)) + (words.bounds - bounds)[text_idx]
    ends = (
        word_offsets[np.minimum(first_word_idx + width, words.bounds[text_idx + 1])] - 1
    )
    spans = zip(memoryview(word_offsets[first_word_idx]), memoryview(ends))
    return (
        np.fromiter(
            (xxh64_intdigest(joined[start:end], _SEED) for start, end in spans),
            np.uint64,
        ),
        bounds,
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's signed 64-bit SimHash: the bits set in over half of its shingle hashes."""
    hashes, bounds = _hash_shingles(texts, shingle_words)
    bin_offsets = bounds_to_run_ids(bounds) * 256
    result = np.zeros((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(
        hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ):
        votes = (
            np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        result[:, byte_idx] = np.packbits(
            2 * votes > np.diff(bounds)[:, None], bitorder="little"
        )
    return result.view("<i8").ravel()


def _find_spanning_forest(members: pa.Table, search: CellSearch) -> pa.RecordBatch:
    """Find near-duplicate pairs in each cell and return only the edges of their spanning forest."""
    cells, first_segments, values = (
        members[name].to_numpy() for name in ("cell", "first", "fingerprint")
    )
    is_cell_start = run_starts(cells)
    in_shared_cell = ~(is_cell_start & np.roll(is_cell_start, -1))
    cells = cells[in_shared_cell]
    first_segments = first_segments[in_shared_cell]
    values = values[in_shared_cell]
    roots = search.merged(values.view(np.uint64), first_segments, cells, values)
    non_roots, indices = np.unique(values[roots != values], return_index=True)
    return pa.RecordBatch.from_pydict(
        {"high": non_roots, "low": roots[roots != values][indices]}
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], min_rows: int = 200_000
) -> Iterator[pa.Table]:
    """Combine batches sorted by cell into larger tables that end on cell boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            table = pa.Table.from_batches(buffer)
            last_cell_start = np.flatnonzero(run_starts(table["cell"].to_numpy()))[-1]
            yield table[:last_cell_start]
            buffer = table[last_cell_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partition_into_cells(
    distinct: DataFrame, ring: Ring, block_rows: int
) -> DataFrame:
    """Partition fingerprints into cells of bounded size so that every near-duplicate pair shares a cell.

    Buckets with more than ``2 * block_rows`` rows are split into blocks, with one cell per block pair.
    """
    probes = [
        F.struct(F.lit(first).alias("first"), F.lit(mask).cast("long").alias("mask"))
        for first, mask in ring.probes()
    ]
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    bucketed = distinct.select("fingerprint", F.inline(F.array(*probes))).select(
        "fingerprint", "first", bucket
    )
    hot_buckets = (
        bucketed.groupBy("bucket").count().where(F.col("count") > 2 * block_rows)
    )
    hot_buckets = reliable_checkpoint(
        hot_buckets.select(
            "bucket", F.ceil(F.col("count") / block_rows).alias("blocks")
        )
    )
    blocked = bucketed.join(
        broadcast_if_small(hot_buckets), "bucket", "left"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode_outer(sequence(0, blocks - 1)) AS other",
    )
    # Store the first segment in the low bits so it is constant within a cell even if bucket hashes collide.
    cell_expr = "shiftleft(xxhash64(bucket, least(own, other), greatest(own, other)), 6) + first AS cell"
    return blocked.where("blocks IS NULL OR own != other").selectExpr(
        cell_expr, "first", "fingerprint"
    )


def with_fingerprint_roots(
    distinct: DataFrame, max_distance: int = 4, block_rows: int = 100_000
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component.

    The input must be materialized and unique on ``fingerprint``. No near-duplicate pair is missed,
    and no task holds more than a cell or returns more edges than fingerprints.
    """
    ring = Ring(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_forest(members, CellSearch(ring))
            for members in _rebatch_by_cell(batches)
        )

    cells = (
        _partition_into_cells(distinct, ring, block_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    roots = find_connected_components(
        cells.mapInArrow(find_edges, "high long, low long")
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's root, and each root's representative document."""
    rows = with_text_columns(
        docs.select("text", document_key().alias("key")),
        lambda texts: {"fingerprint": fingerprints(texts, shingle_words)},
        "fingerprint long",
    )
    rows = reliable_checkpoint(rows.drop("text"))
    representative = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    ).alias("leader")
    distinct = reliable_checkpoint(
        rows.groupBy("fingerprint").agg(representative, F.count("*").alias("copies"))
    )
    with_roots = reliable_checkpoint(with_fingerprint_roots(distinct, max_distance))
    representatives = with_roots.groupBy("root").agg(
        F.min("leader")["key"].alias("leader"), F.count("*").alias("key_rows")
    )
    return rows, with_roots.drop("leader"), reliable_checkpoint(representatives)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document: ``doc_id``, its 64-bit ``fingerprint`` and its cluster's ``component_id``.

    Shingles are ``shingle_words`` whitespace-separated words, ASCII-lowercased; a shorter text is a
    single shingle. Fingerprints within Hamming distance ``max_distance`` are connected, and each
    component is labeled with its minimum ID. Fingerprints are deduplicated before the search.

    Text that is null or has no words gets fingerprint 0, which matches like any other. A tied vote
    gives a 0 bit. Rows with duplicate IDs are clustered by their own text. Null IDs are skipped when
    labeling, so ``component_id`` is null only if all IDs in the cluster are null. Other columns are
    ignored; empty input returns no rows.
    """
    rows, with_roots, representatives = _cluster_documents(
        docs, shingle_words, max_distance
    )
    labeled = skew_aware_join(with_roots, representatives, "root").selectExpr(
        "fingerprint", "leader.doc_id AS component_id", "copies AS key_rows"
    )
    return skew_aware_join(rows, reliable_checkpoint(labeled), "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the lowest ID, unchanged, from each :func:`cluster_near_duplicates` cluster.

    If several rows share that ID and the same text, an arbitrary one is kept.
    """
    key_col = temp_column_name("key")
    row_number_col = temp_column_name("copy_no")
    representatives = _cluster_documents(docs, shingle_words, max_distance)[2].select(
        F.col("leader").alias(key_col)
    )
    # Spark keeps one row per key in each task before this window's shuffle, which the join then reuses.
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col,
        F.row_number().over(
            Window.partitionBy(key_col).orderBy(F.col("text").isNull())
        ),
    )
    return (
        numbered.where(F.col(row_number_col) == 1)
        .join(representatives.hint("merge"), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
