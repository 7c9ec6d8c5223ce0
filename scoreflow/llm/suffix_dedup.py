"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Tasks find the anchors in their texts. Shuffling the fingerprints identifies anchors that occur
   more than once; only their windows can be duplicates.
2. Tasks sort the suffixes at those anchors into runs, front-code them and shuffle them to buckets.
3. Each bucket merges its runs with a loser tree. The longest common prefixes (LCPs) in merged order,
   together with the bytes before each anchor, identify exactly which windows also occur earlier.

Hashes are used only to select and route suffixes. Every removal is verified by byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.llm.anchors import Anchors, anchor_gram_length
from scoreflow.llm.frames import bucket_count
from scoreflow.llm.suffix_runs import (
    common_prefix_lengths,
    merge_runs,
    padded,
    to_padded_matrix,
    slice_rows_to_binary,
    argsort_rows,
)
from scoreflow.llm.texts import (
    SpanHasher,
    lengths_to_bounds,
    chunk_slices,
    to_flat_bytes,
    pack_by_bucket,
    run_starts,
    mix_hash64,
    unpack_column,
)
from scoreflow.session import reliable_checkpoint, session_setting

_MAX_ID = (1 << 63) - 1
_TEXT_BYTES_PER_BUCKET = 16 << 20
_TEXT_BYTES_PER_TALLY = 8 << 20
_SUFFIXES_PER_SORT = 1 << 15
_ANCHORS_PER_SPLIT = 1 << 10
_MAX_HOT_KEYS = 1_000_000

_TALLY_SCHEMA = (
    "bucket long, fingerprint array<long>, tag array<long>, weight array<int>"
)
_RUN_SCHEMA = (
    "bucket long, shared array<short>, tail array<binary>, before array<binary>, "
    "rank array<long>, tag array<long>, place array<int>"
)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix_hash64(hashes) % np.uint64(n_buckets)).astype(np.int64)


def _find_repeated_fingerprints(tallies: pa.Table) -> pa.Table:
    """Return a bucket's records with repeated fingerprints; one per fingerprint has the ``variants`` total."""
    fingerprints, tags, weights = (
        unpack_column(tallies, name).to_numpy()
        for name in ("fingerprint", "tag", "weight")
    )
    codes, _ = pd.factorize(fingerprints)
    totals = np.bincount(codes, weights).astype(np.int64)[codes]
    variants = totals * run_starts(np.maximum.accumulate(codes))
    return pa.table(
        {"fingerprint": fingerprints, "tag": tags, "variants": variants}
    ).filter((weights == 0) | (totals > 1))


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps for finding duplicate windows of ``window`` bytes."""

    window: int

    @property
    def max_offset(self) -> int:
        """Maximum distance in bytes from a window's start to its anchor."""
        return self.window - anchor_gram_length(self.window)

    def tally(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit one record per fingerprint to its bucket, weighted by its number of distinct contexts.

        Further local occurrences are already known to be duplicates. They are bucketed by document
        with weight 0, so that a frequent passage does not create a hot bucket.
        """
        for batch in batches:
            for row_slice in chunk_slices(batch["content"], _TEXT_BYTES_PER_TALLY):
                docs, anchor_chunks = batch[row_slice], []
                for chunk in chunk_slices(docs["content"]):
                    data, bounds = to_flat_bytes(docs["content"][chunk])
                    anchors = Anchors.find(SpanHasher(data), bounds, self.window)
                    tags = docs["tag"][chunk].to_numpy()[
                        np.searchsorted(bounds, anchors.starts, "right") - 1
                    ]
                    anchor_chunks.append((anchors.fingerprints, anchors.contexts, tags))
                fingerprints, contexts, tags = map(np.concatenate, zip(*anchor_chunks))
                codes, _ = pd.factorize(fingerprints)
                is_first = run_starts(np.maximum.accumulate(codes))
                variants = np.bincount(codes, ~pd.Index(contexts).duplicated())
                weights = (
                    np.maximum(variants, np.minimum(np.bincount(codes), 2)).astype(
                        np.int32
                    )[codes]
                    * is_first
                )
                bucket = _hash_to_bucket(
                    np.where(is_first, fingerprints, tags), n_buckets
                )
                yield pack_by_bucket(
                    bucket, fingerprint=fingerprints, tag=tags, weight=weights
                )

    def _suffixes(
        self, docs: pa.RecordBatch, hot_keys: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the suffixes at the documents' repeated anchors, with their preceding bytes reversed."""
        data, bounds = to_flat_bytes(docs["content"])
        hasher = SpanHasher(data)
        anchors = Anchors.find(hasher, bounds, self.window)
        anchors = anchors[
            pd.Index(anchors.fingerprints).isin(docs["repeated"].flatten().to_numpy())
        ]
        is_hot = hot_keys.searchsorted(
            anchors.fingerprints, "right"
        ) > hot_keys.searchsorted(anchors.fingerprints)
        for start in range(0, len(anchors), _ANCHORS_PER_SPLIT):
            anchor_slice = slice(start, start + _ANCHORS_PER_SPLIT)
            chunk = anchors[anchor_slice].split(
                is_hot[anchor_slice], hasher, self.window
            )
            doc_idx = np.searchsorted(bounds, chunk.starts, "right") - 1
            chunk_data = data[chunk.starts[0] : chunk.ends[-1]]
            positions = chunk.places - chunk.starts[0]
            suffix_lengths = chunk.ends - chunk.places
            before_lengths = chunk.places - chunk.starts
            yield {
                "fingerprint": chunk.fingerprints,
                "suffix": padded(chunk_data, positions, suffix_lengths, self.window),
                "suffix_length": suffix_lengths,
                "before": padded(
                    chunk_data[::-1],
                    len(chunk_data) - positions,
                    before_lengths,
                    self.max_offset + 1,
                ),
                "before_length": before_lengths,
                "rank": docs["rank"].to_numpy()[doc_idx],
                "tag": docs["tag"].to_numpy()[doc_idx],
                "place": (chunk.places - bounds[doc_idx]).astype(np.int32),
            }

    def sorted_runs(
        self, batches: Iterator[pa.RecordBatch], hot_keys: np.ndarray, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for batch in batches:
            batch = batch.filter(batch["repeated"].is_valid())
            for row_slice in chunk_slices(batch["content"]):
                for suffixes in self._suffixes(batch[row_slice], hot_keys):
                    buffer.append(suffixes)
                    count += len(suffixes["place"])
                    if count >= _SUFFIXES_PER_SORT:
                        yield _build_front_coded_runs(buffer, n_buckets)
                        buffer, count = [], 0
        if buffer:
            yield _build_front_coded_runs(buffer, n_buckets)

    def repeated_spans(self, runs: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return, per suffix, the span of its windows that also occur earlier.

        Two windows starting ``offset`` bytes before their anchors are equal if their suffixes match
        for the rest of the window and their reversed preceding bytes match for ``offset`` bytes.
        """
        shared = unpack_column(runs, "shared").to_numpy()
        tails = unpack_column(runs, "tail")
        bounds = lengths_to_bounds(pc.list_value_length(runs["shared"]).to_numpy())
        merged = merge_runs(
            shared.tolist(),
            tails.to_numpy(zero_copy_only=False).tolist(),
            bounds.tolist(),
        )
        suffix_order, suffix_lcps = map(np.array, merged)
        before, before_lengths = to_padded_matrix(
            unpack_column(runs, "before"), self.max_offset + 1
        )
        before_order = argsort_rows(before, before_lengths)
        before_lcps = common_prefix_lengths(
            before[before_order], before_lengths[before_order]
        )

        ranks, tags, positions = (
            unpack_column(runs, name).to_numpy() for name in ("rank", "tag", "place")
        )
        corpus_order = np.lexsort((before_lengths, positions, tags, ranks))
        min_offsets = self.window - shared - pc.binary_length(tails).to_numpy()
        candidates = _CandidateAnchors(
            np.argsort(suffix_order)[corpus_order],
            np.argsort(before_order)[corpus_order],
            min_offsets[corpus_order],
            before_lengths[corpus_order],
        )
        nearest, farthest = candidates.repeated_offsets(
            suffix_lcps, before_lcps, self.window
        )
        tags = tags[corpus_order]
        positions = positions[corpus_order]
        spans = pa.table(
            {
                "tag": tags,
                "start": positions - farthest,
                "end": positions - nearest + self.window,
            }
        )
        return spans.filter(farthest >= 0)


@dataclass(frozen=True)
class _CandidateAnchors:
    """Anchors in corpus order, with their positions in both sort orders and their window offset ranges."""

    suffix_places: np.ndarray
    before_places: np.ndarray
    least_offsets: np.ndarray
    most_offsets: np.ndarray

    def repeated_offsets(
        self, suffix_lcps: np.ndarray, before_lcps: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max offset of each anchor's duplicate windows; the max is -1 if it has none."""
        count = len(self.suffix_places)
        nearest = np.full(count, window, np.int32)
        farthest = np.full(count, -1, np.int32)
        for offset in range(self.least_offsets.min(), self.most_offsets.max() + 1):
            active = np.flatnonzero(
                (self.least_offsets <= offset) & (offset <= self.most_offsets)
            )
            suffix_groups = np.cumsum(suffix_lcps < window - offset)[
                self.suffix_places[active]
            ]
            before_groups = np.cumsum(before_lcps < offset)[self.before_places[active]]
            codes, _ = pd.factorize(suffix_groups * (count + 1) + before_groups)
            duplicates = active[~run_starts(np.maximum.accumulate(codes))]
            nearest[duplicates], farthest[duplicates] = (
                np.minimum(nearest[duplicates], offset),
                offset,
            )
        return nearest, farthest


def _build_front_coded_runs(
    chunks: list[dict[str, np.ndarray]], n_buckets: int, max_copies: int = 8
) -> pa.RecordBatch:
    """Sort suffixes into one run per bucket, omitting the prefix each shares with its predecessor.

    When many suffixes are equal on both sides of their anchors, only the earliest must be compared
    across tasks. It goes to its unsalted bucket, and a copy goes with the rest to a salted bucket.
    """
    rows = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    order = np.lexsort((rows["place"], rows["tag"], rows["rank"]))
    sort_keys = [
        rows[name] for name in ("suffix", "suffix_length", "before", "before_length")
    ]
    order = order[argsort_rows(*(field[order] for field in sort_keys))]

    is_first = np.arange(len(order)) == 0
    for field in sort_keys:
        field = field[order].reshape(len(order), -1)
        is_first[1:] |= (field[1:] != field[:-1]).any(axis=1)
    group_idx = np.cumsum(is_first) - 1
    salts = (np.bincount(group_idx) > max_copies) * (rows["tag"] + rows["place"])[
        order[is_first]
    ]
    unsalted, salted = (
        _hash_to_bucket(rows["fingerprint"][order] + salt, n_buckets)
        for salt in (0, salts[group_idx])
    )
    output_idx = np.repeat(np.arange(len(order)), 1 + (is_first & (unsalted != salted)))
    bucket = np.where(run_starts(output_idx), salted[output_idx], unsalted[output_idx])

    bucket_order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[bucket_order], {
        name: values[order[output_idx[bucket_order]]] for name, values in rows.items()
    }
    shared = common_prefix_lengths(rows["suffix"], rows["suffix_length"]) * ~run_starts(
        bucket
    )
    return pack_by_bucket(
        bucket,
        shared=shared.astype(np.int16),
        tail=slice_rows_to_binary(rows["suffix"], shared, rows["suffix_length"]),
        before=slice_rows_to_binary(rows["before"], 0 * shared, rows["before_length"]),
        **{name: rows[name] for name in ("rank", "tag", "place")},
    )


def _apply_per_bucket(
    df: DataFrame, n_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket in its own task; hash partitioning would give some tasks several."""
    partitioned = df.withColumn("bucket", F.col("bucket").cast("int")).repartitionById(
        n_buckets, "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    window_spec = Window.partitionBy("tag").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    )
    runs = flagged.withColumn(
        "run",
        F.sum("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    runs = runs.groupBy("tag", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("tag").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def _remove_spans(content: Column, removed: Column) -> Column:
    """Return the bytes outside the ``removed`` spans. Casts between binary and string preserve all bytes."""

    def extract_gap(idx: Column) -> Column:
        start = F.coalesce(F.get(removed, idx - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(removed, idx)["start"], F.octet_length(content))
        return F.substring(content, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(removed)), extract_gap), ""
    ).cast("binary")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte is removed if it lies in any ``min_bytes``-byte window of the UTF-8 text that also occurs
    earlier, either in a document with a lower ID or in the same document. Matches never cross
    document boundaries, may overlap, and are evaluated against the original input. ``kept`` is
    binary because a span may end inside a multibyte character.

    Each bucket merges about ``bucket_suffixes`` suffixes. To avoid skew, an anchor with more distinct
    contexts than that (e.g. boilerplate) is split into one suffix per window, which distribute evenly.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with the
    same ID and text count as one document, and each gets its result. Null IDs sort last, and different
    texts with the same ID are ordered by hash. Other columns are ignored; empty input returns no rows.
    """
    if not 1 <= min_bytes < 1 << 15:
        raise ValueError("min_bytes must be from 1 to 32,767")
    search = _RepeatSearch(min_bytes)
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("content"),
    )
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    rows = rows.withColumn("tag", F.xxhash64(rank, "content"))

    total_bytes = rows.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_tally_buckets = bucket_count(docs, total_bytes, _TEXT_BYTES_PER_BUCKET)
    tallies = rows.select("tag", "content").mapInArrow(
        lambda batches: search.tally(batches, n_tally_buckets), _TALLY_SCHEMA
    )
    repeated = _apply_per_bucket(
        tallies,
        n_tally_buckets,
        _find_repeated_fingerprints,
        "fingerprint long, tag long, variants long",
    )
    # Clean up the fingerprint shuffle files after checkpointing to free disk space for the suffixes.
    with session_setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        repeated = reliable_checkpoint(repeated.select("*"))
    hot_keys = (
        repeated.where(F.col("variants") > bucket_suffixes)
        .orderBy(F.desc("variants"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = np.sort(hot_keys.toArrow()["fingerprint"].to_numpy())
    n_buckets = bucket_count(docs, repeated.count(), bucket_suffixes)

    # Both joins read all columns of this shuffle, so Spark reuses the exchange and shuffles the texts once.
    texts = rows.repartition("tag")
    numbered = texts.withColumns(
        {
            "rank": rank,
            "copy_no": F.row_number().over(Window.partitionBy("tag").orderBy("tag")),
        }
    )
    repeated_by_doc = repeated.groupBy("tag").agg(
        F.collect_set("fingerprint").alias("repeated")
    )
    runs = numbered.where("copy_no = 1").join(
        repeated_by_doc.hint("merge"), "tag", "left"
    )
    runs = runs.mapInArrow(
        lambda batches: search.sorted_runs(batches, hot_keys, n_buckets), _RUN_SCHEMA
    )
    spans = _apply_per_bucket(
        runs, n_buckets, search.repeated_spans, "tag long, start int, end int"
    )

    result = texts.join(_merge_spans(spans).hint("merge"), "tag", "left")
    result = result.withColumn("removed", F.coalesce("removed", F.array()))
    deduplicated = _remove_spans(F.col("content"), F.col("removed")).alias("kept")
    return result.select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        "removed",
        deduplicated,
    )
