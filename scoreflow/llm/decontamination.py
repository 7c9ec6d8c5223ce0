"""Detect benchmark passages in documents with a prefix-filtered set join, using only built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.llm.frames import (
    broadcast_if_small,
    document_key,
    temp_column_name,
    sanitized_text,
)
from scoreflow.session import reliable_checkpoint

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Per-word overhead in a broadcast row, excluding the word's own bytes.
_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and search settings.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document is contaminated if matching windows cover at least one word and at least
    ``min_hit_percent`` of its words. ``shingle_words`` and ``block_bytes`` (the limit on benchmark
    data broadcast at once) affect performance but never the result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    shingle_words: int = 3
    block_bytes: int = 256 << 20


def _extract_words() -> Column:
    lowered = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _hash_shingle(
    words_col: str, position_col: str, width: Column, max_width: int
) -> Column:
    """Hash ``width`` words starting at ``position_col``. A collision only adds a candidate match."""
    return F.xxhash64(
        *(
            F.when(width > i, F.get(words_col, F.col(position_col) + i))
            for i in range(max_width)
        )
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` and ``window`` (an array of words), each with a ``window_id``."""
    items = benchmark.select("item_id", _extract_words().alias("words")).where(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    windows = starts.select(
        "item_id", F.slice("words", F.col("start"), window_words).alias("window")
    ).distinct()
    return windows.withColumn(
        "window_id", F.unhex(F.sha2(F.array_join("window", " "), 256))
    )


def _explode_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and shingle width. Within a stage, a document's rows share ``words``."""
    tokenized = docs.select(
        document_key().alias("key"), _extract_words().alias("words")
    )
    # An inner explode would make Spark tokenize each text a second time to check for an empty array.
    positions = tokenized.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    ).drop("word")
    width = F.lit(widths[0]) if len(widths) == 1 else F.explode(F.lit(list(widths)))
    shingle = _hash_shingle("words", "place", F.col("width"), max(widths))
    return positions.withColumn("width", width).select(
        "key", "words", "place", shingle.alias("shingle")
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, shingle_words: int
) -> DataFrame:
    """Find all exact matches of the distinct windows in one benchmark block.

    A document can contain a window only if it contains all of the window's shingles, so the prefix
    filter needs just one shingle per window. The one that is rarest in the corpus is the join key.
    """
    windows = windows.withColumn(
        "width", F.least(F.size("window"), F.lit(shingle_words))
    )
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    doc_shingles = _explode_document_shingles(docs, widths or [shingle_words])
    window_shingles = windows.selectExpr(
        "*", "explode(sequence(0, size(window) - width)) AS offset"
    ).withColumn(
        "shingle", _hash_shingle("window", "offset", F.col("width"), shingle_words)
    )

    distinct_shingles = F.broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")).alias(
        "rarest"
    )
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window_id", "window")
        .agg(rarest)
    )
    prefixes = reliable_checkpoint(
        prefixes.select("window_id", "window", "rarest.shingle", "rarest.offset")
    )

    start = F.col("place") - F.col("offset")
    length = F.size("window")
    in_bounds = (length <= F.size("words")) & start.between(0, F.size("words") - length)
    is_match = F.when(in_bounds, F.slice("words", start + 1, length) == F.col("window"))
    matches = doc_shingles.join(F.broadcast(prefixes), "shingle").where(is_match)
    n_words = F.size("words").cast("long").alias("n_words")
    return matches.select(
        "key", n_words, "window_id", start.alias("start"), (start + length).alias("end")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Search one benchmark block at a time, and return all matches and the window-to-item mapping."""
    windows = reliable_checkpoint(_build_item_windows(benchmark, rule.window_words))
    row_bytes = F.octet_length(F.array_join("window", "")) + _BYTES_PER_WORD * (
        F.size("window") + 4
    )
    n_blocks = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // rule.block_bytes + 1
    distinct_windows = windows.drop("item_id").distinct()
    block_id = F.pmod(F.xxhash64("window_id"), F.lit(n_blocks))
    block_matches = [
        reliable_checkpoint(
            _find_window_matches(
                docs, distinct_windows.where(block_id == i), rule.shingle_words
            )
        )
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.unionByName, block_matches), windows.select(
        "window_id", "item_id"
    )


def _compute_coverage(matches: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute ``n_hit`` and ``contaminated`` for each document with at least one match."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        matches.withColumn("new", newly_covered)
        .groupBy("key", "n_words")
        .agg(F.sum("new").alias("n_hit"))
    )
    is_contaminated = 100 * F.col("n_hit") >= rule.min_hit_percent * F.col("n_words")
    return hits.select("key", "n_hit", is_contaminated.alias("contaminated"))


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
    ``n_hit`` counts the words covered by any matching window of ``benchmark`` (``item_id``,
    ``text``), and ``item_ids`` lists the matching items in ascending order.

    The first pass over the corpus ranks the benchmark's shingles by frequency. The second joins on
    each window's rarest shingle, drops candidates where the window is too long or out of bounds,
    and verifies the rest word by word. Only the matches are shuffled.

    Null and empty texts have no words in either input. Duplicate items count once, and an item with
    a null id contributes to ``n_hit`` but is omitted from ``item_ids``. Duplicate document rows get
    identical results, including those with null ids. Other columns are ignored. An empty benchmark
    matches nothing, and an empty ``docs`` returns no rows.
    """
    matches, window_items = _find_benchmark_matches(docs, benchmark, rule)
    matched_items = (
        matches.select("key", "window_id")
        .distinct()
        .join(broadcast_if_small(window_items), "window_id")
    )
    matched_items = matched_items.groupBy("key").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    n_words = F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(document_key().alias("key"), n_words.alias("n_words"))
    return word_counts.join(
        _compute_coverage(matches, rule).join(matched_items, "key").hint("merge"),
        "key",
        "left",
    ).select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated, leaving columns unchanged."""
    key_col = temp_column_name("key")
    coverage = _compute_coverage(
        _find_benchmark_matches(docs, benchmark, rule)[0], rule
    )
    contaminated_keys = reliable_checkpoint(
        coverage.where("contaminated").select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(broadcast_if_small(contaminated_keys), key_col, "left_anti")
        .drop(key_col)
    )
