"""Assign documents to shards balanced by bytes, words and rows, using vector bin packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import temp_column_name, sanitized_text, word_count
from scoreflow.llm.texts import lengths_to_bounds
from scoreflow.operators.ordering import with_row_number
from scoreflow.session import reliable_checkpoint, create_local_df

_LOAD_COLUMNS = ("bytes", "words", "rows")
# A group is heavy if its load in any dimension exceeds the shard capacity divided by this value.
_HEAVY_GROUP_DIVISOR = 64
_FILLERS_PER_SHARD = 8


def _packing_order(loads: np.ndarray, shards: int) -> np.ndarray:
    """Order loads by descending distance from the median, so typical loads can balance out the outliers.

    A sample of the smaller loads is placed last, in descending size, to fill the remaining gaps.
    """
    if not len(loads):
        return np.zeros(0, int)
    priorities = np.abs(loads - np.median(loads, axis=0)).sum(axis=1)
    smaller_half = np.argsort(loads[:, 0], kind="stable")[: len(loads) // 2]
    fillers = smaller_half[
        :: max(len(smaller_half) // (_FILLERS_PER_SHARD * shards), 1)
    ]
    priorities[fillers] = np.arange(-len(fillers), 0)
    return np.argsort(-priorities, kind="stable")


def place_by_dot_product(
    loads: np.ndarray, residual: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each load vector to the shard whose residual capacity has the highest dot product with it.

    Only shards with enough capacity in the first dimension (bytes) are candidates. If there are none,
    the shard with the most free bytes is used. Ties go to the earlier load and the lower shard ID.
    Returns each load's shard ID and the updated residual capacity.
    """
    residual = residual.copy()
    shard_ids = np.empty(len(loads), np.int32)
    for idx in _packing_order(loads, len(residual)):
        load = loads[idx]
        fits = residual[:, 0] >= load[0]
        shard = (
            np.where(fits, residual @ load, -np.inf).argmax()
            if fits.any()
            else residual[:, 0].argmax()
        )
        residual[shard] -= load
        shard_ids[idx] = shard
    return shard_ids, residual


def _load_vectors(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]) / capacity
    )


def _place_heavy_groups(
    groups: pa.Table, capacity: np.ndarray, shards: int
) -> tuple[list[dict], np.ndarray]:
    """Assign heavy groups to shards, splitting any that exceed a shard's byte capacity into small chunks."""
    loads = _load_vectors(groups, capacity)
    row_counts = groups["rows"].to_numpy()
    n_chunks = np.where(
        loads[:, 0] > 1,
        np.minimum(np.ceil(loads[:, 0] * _HEAVY_GROUP_DIVISOR), row_counts),
        1,
    ).astype(int)
    group_idx = np.repeat(np.arange(len(loads)), n_chunks)
    bounds = lengths_to_bounds(n_chunks)
    chunk_idx = np.arange(len(group_idx)) - bounds[group_idx]
    chunk_rows = -((chunk_idx - row_counts[group_idx]) // n_chunks[group_idx])
    chunk_loads = loads[group_idx] * (chunk_rows / row_counts[group_idx])[:, None]
    shard_ids, residual = place_by_dot_product(
        chunk_loads, np.ones((shards, len(_LOAD_COLUMNS)))
    )
    rows_before = lengths_to_bounds(np.where(n_chunks > 1, row_counts, 0)).tolist()
    return [
        {
            "digest": digest,
            "shards": shard_ids[bounds[i] : bounds[i + 1]].tolist(),
            "rows_before": rows_before[i],
        }
        for i, digest in enumerate(groups["digest"].to_pylist())
    ], residual


def _assign_heavy_group_rows(rows: DataFrame, placements: list[dict]) -> DataFrame:
    """Return heavy-group rows with their ``shard``, assigning a split group's rows to chunks round-robin."""
    schema = "digest binary, shards array<int>, rows_before long"
    joined = rows.join(
        F.broadcast(create_local_df(rows.sparkSession, placements, schema)), "digest"
    )
    unsplit_rows = joined.where("size(shards) = 1").select(
        *rows.columns, F.col("shards")[0].alias("shard")
    )
    if all(len(placement["shards"]) == 1 for placement in placements):
        return unsplit_rows
    split_rows = with_row_number(
        joined.where("size(shards) > 1"), ["digest", "doc_id", "row_no"], "turn"
    )
    shard = F.expr("shards[(turn - rows_before - 1) % size(shards)]")
    return unsplit_rows.unionByName(
        split_rows.select(*rows.columns, shard.alias("shard"))
    )


def _place_light_groups(
    groups: DataFrame, capacity: np.ndarray, residual: np.ndarray, n_lanes: int
) -> DataFrame:
    """Pack light groups in parallel hash partitions (lanes), each filling its share of the residual capacity."""
    residual = np.maximum(residual, 1e-12)
    shares = residual / residual.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("digest")
        loads = _load_vectors(lane, capacity)
        shard_ids, _ = place_by_dot_product(loads, shares * loads.sum(axis=0))
        return pa.table({"digest": lane["digest"], "shard": shard_ids})

    groups_with_lane = groups.withColumn(
        "lane", F.pmod(F.xxhash64("digest"), F.lit(n_lanes))
    )
    return groups_with_lane.groupBy("lane").applyInArrow(
        pack_lane, "digest binary, shard int"
    )


def _with_slots(assigned: DataFrame, shards: int) -> DataFrame:
    counts = dict(assigned.groupBy("shard").count().collect())
    shard_offsets = F.lit(
        lengths_to_bounds(np.array([counts.get(shard, 0) for shard in range(shards)]))
    )
    numbered = with_row_number(
        assigned, ["shard", "doc_id", "digest", "row_no"], "slot"
    )
    return numbered.withColumn(
        "slot", F.col("slot") - 1 - shard_offsets[F.col("shard")]
    )


def _build_manifest(
    docs: DataFrame, row_id: Column, shards: int, groups_per_lane: int
) -> DataFrame:
    """Return each row's loads, ``shard`` and ``slot``, along with its unique ``row_no``."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    content = sanitized_text().cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        word_count().alias("words"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.md5(content)).alias("digest"),
        row_id.alias("row_no"),
    )
    rows = reliable_checkpoint(rows)
    load_aggs = (
        F.sum("size").alias("bytes"),
        F.sum("words").alias("words"),
        F.count("*").alias("rows"),
    )
    groups = reliable_checkpoint(rows.groupBy("digest").agg(*load_aggs))
    group_count, *totals = groups.agg(F.count("*"), *map(F.sum, _LOAD_COLUMNS)).first()
    capacity = np.array([total or 1 for total in totals]) / shards

    is_heavy = (
        F.greatest(
            *(F.col(name) / share for name, share in zip(_LOAD_COLUMNS, capacity))
        )
        > 1 / _HEAVY_GROUP_DIVISOR
    )
    heavy, residual = _place_heavy_groups(
        groups.where(is_heavy).toArrow().sort_by("digest"), capacity, shards
    )
    light = _place_light_groups(
        groups.where(~is_heavy), capacity, residual, group_count // groups_per_lane + 1
    )
    light_rows = rows.join(
        F.broadcast(groups.where(is_heavy).select("digest")), "digest", "left_anti"
    )
    assigned = reliable_checkpoint(
        _assign_heavy_group_rows(rows, heavy).unionByName(
            light_rows.join(light.hint("merge"), "digest")
        )
    )
    return _with_slots(assigned, shards)


def assign_shards(
    docs: DataFrame, shards: int = 16, groups_per_lane: int = 10_000
) -> DataFrame:
    """Return a manifest with one row per document: ``doc_id``, ``size``, ``words``, ``text_crc32``,
    ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one separator. Identical texts form a group with a
    load vector of bytes, words and rows. Each group is assigned to the shard whose residual capacity
    has the highest dot product with that vector. Bytes take priority when all three can't be
    balanced. A group is split across shards only if it exceeds a shard's byte capacity. Slots are
    numbered from 0 within each shard, in ID order.

    Texts are read once and never shuffled. Only heavy groups, at most 192 per shard, are assigned on
    the driver; the rest are packed in hash partitions (lanes) of about ``groups_per_lane`` groups.

    Null text is treated as empty (size 1), null IDs sort first, and duplicate rows each get a slot.
    Other columns are ignored, and empty input returns an empty manifest. The result is deterministic.
    """
    manifest = _build_manifest(
        docs, F.monotonically_increasing_id(), shards, groups_per_lane
    )
    return manifest.select("doc_id", "size", "words", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, shards: int = 16, groups_per_lane: int = 10_000
) -> DataFrame:
    """Write each row to the shard chosen by :func:`assign_shards` and return the output, read back.

    Creates ``output_dir`` with a ``shard=N`` Parquet partition for each non-empty shard. Multiple
    tasks write each shard; reading its files in name order yields the rows in ``slot`` order.

    Rows are preserved, including nulls and duplicates, but existing ``shard`` or ``slot`` columns are
    replaced. Rows with the same ID and text may be assigned slots in any order. Empty input produces
    a directory with no partitions.
    """
    row_id_col = temp_column_name("row_no")
    placement_col = temp_column_name("place")
    # Checkpointed row IDs provide a unique join key, so duplicate rows cannot skew the join.
    numbered = reliable_checkpoint(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    placements = _build_manifest(
        numbered, F.col(row_id_col), shards, groups_per_lane
    ).select(
        F.col("row_no").alias(row_id_col),
        F.struct("shard", "slot").alias(placement_col),
    )
    assigned = numbered.drop("shard", "slot").join(placements.hint("merge"), row_id_col)
    assigned = assigned.select(
        "*", f"{placement_col}.slot", f"{placement_col}.shard"
    ).drop(row_id_col, placement_col)
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)
