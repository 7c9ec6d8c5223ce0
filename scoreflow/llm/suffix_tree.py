"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996) over integer symbols, stored in DataFrames.

An n-gram is a context followed by one more symbol. Both are stored most recent symbol first and
padded with ``PAD_SYMBOL``: DataFrames use ``SYMBOL_COLUMNS``, and arrays have one row per column.
Dropping a node's oldest symbol to get its parent therefore leaves the other symbols in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.texts import mix_hash64
from scoreflow.session import checkpoint_and_release_shuffles

MAX_DEPTH = 3
SYMBOL_COLUMNS = [f"s{position}" for position in range(MAX_DEPTH + 1)]
PAD_SYMBOL = 0
# Terminates every text and also serves as the context of a text's first word.
END_SYMBOL = 1
# Fixed-point sums don't depend on summation order, so results are deterministic across runs.
LOG_FIXED_POINT_SCALE = 2.0**32


def longest_grams(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return each symbol of the concatenated texts with up to ``depth`` preceding symbols of the same text."""
    grams = np.full(
        (len(SYMBOL_COLUMNS), len(symbols)),
        PAD_SYMBOL,
        np.min_scalar_type(symbols.max(initial=0)),
    )
    grams[0] = symbols
    for position in range(1, depth + 1):
        grams[position] = np.roll(grams[0], position) * (
            position == 1 or grams[position - 1] > END_SYMBOL
        )
    return grams


def gram_lengths(grams: np.ndarray) -> np.ndarray:
    return (grams != PAD_SYMBOL).sum(axis=0, dtype=np.uint8)


def suffixes(grams: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    return grams * (np.arange(len(grams))[:, None] < lengths)


def extend_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash with one older symbol. The empty n-gram hashes to 0."""
    return mix_hash64(hashes + symbols.astype(np.uint64))


def _filter_by_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Filter each array by ``mask``. Faster than boolean indexing for irregular masks."""
    indices = np.flatnonzero(mask)
    return [array.take(indices) for array in arrays]


def compute_partition_keys(
    grams: np.ndarray, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram's shortest suffix not in ``hot_keys``, and the number of suffixes skipped.

    An n-gram with no such suffix uses its own hash. Partitioning by these keys co-locates all
    occurrences of that suffix and of longer ones, while spreading out hot suffixes to avoid skew.
    """
    hot_index = pd.Index(hot_keys)
    rows = np.arange(grams.shape[1])
    hashes = np.zeros(len(rows), np.uint64)
    num_skipped = np.zeros(len(rows), np.uint8)
    for symbols in grams:
        rows = rows[symbols[rows] != PAD_SYMBOL]
        hashes[rows] = suffix_hashes = extend_hashes(hashes[rows], symbols[rows])
        rows = rows.compress(hot_index.get_indexer(suffix_hashes) >= 0)
        num_skipped[rows] += 1
    return hashes, num_skipped


def count_suffixes(
    grams: np.ndarray, counts: np.ndarray, num_skipped: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` by suffix and return the suffixes that reach ``min_count``, with their totals.

    The ``num_skipped`` shortest suffixes of each n-gram are not counted.
    """
    radix = int(grams.max(initial=0)) + 1
    rows = np.arange(grams.shape[1])
    groups = np.zeros(len(rows), np.int64)
    frequent_suffixes = []
    totals = []
    for position, symbols in enumerate(grams):
        rows, groups = _filter_by_mask(symbols[rows] != PAD_SYMBOL, rows, groups)
        groups, keys = pd.factorize(groups * radix + symbols[rows], size_hint=1024)
        representative_rows = np.empty(len(keys), np.int64)
        weights = counts[rows]
        representative_rows[groups] = rows
        sums = np.bincount(groups, weights * (num_skipped[rows] <= position)).astype(
            np.int64
        )
        frequent_suffixes.append(
            suffixes(grams[:, representative_rows[sums >= min_count]], position + 1)
        )
        totals.append(sums[sums >= min_count])
        # Prune infrequent groups: an n-gram can't be more frequent than its suffix.
        rows, groups = _filter_by_mask(
            (np.bincount(groups, weights) >= min_count)[groups], rows, groups
        )
    return np.concatenate(frequent_suffixes, axis=1), np.concatenate(totals)


def sum_suffix_weights(
    grams: np.ndarray, weighted_grams: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each n-gram in ``grams``, sum the ``weights`` of its suffixes found in ``weighted_grams``."""
    radix = int(max(grams.max(initial=0), weighted_grams.max(initial=0))) + 1
    lengths = gram_lengths(weighted_grams)
    rows, entries = np.arange(grams.shape[1]), np.arange(len(weights))
    sums, groups, entry_groups = (
        np.zeros(len(indices), np.int64) for indices in (rows, rows, entries)
    )
    for position in range(len(grams)):
        entry_groups, keys = pd.factorize(
            entry_groups * radix + weighted_grams[position][entries]
        )
        group_weights = np.zeros(len(keys), np.int64)
        is_complete = lengths[entries] == position + 1
        np.add.at(
            group_weights, entry_groups[is_complete], weights[entries[is_complete]]
        )
        entries, entry_groups = entries[~is_complete], entry_groups[~is_complete]
        groups = pd.Index(keys).get_indexer(groups * radix + grams[position][rows])
        rows, groups = _filter_by_mask(groups >= 0, rows, groups)
        sums[rows] += group_weights[groups]
    return sums


def _fixed_point_sum(terms: Column, bits: int) -> Column:
    return F.sum(F.rint(terms * 2.0**bits).cast("long")) / 2.0**bits


def _as_context(depth: int) -> list[Column]:
    """Alias an n-gram's symbol columns as the context columns of the n-grams that extend it."""
    return [
        F.col(SYMBOL_COLUMNS[position]).alias(SYMBOL_COLUMNS[position + 1])
        for position in range(depth)
    ]


def _pad_symbol_columns(names: list[str]) -> list[Column]:
    symbols = [
        *map(F.col, names),
        *[F.lit(PAD_SYMBOL).cast("long")] * len(SYMBOL_COLUMNS),
    ]
    return [symbol.alias(name) for symbol, name in zip(symbols, SYMBOL_COLUMNS)]


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of the tree. In both DataFrames the context starts at ``s1``.

    Each row of ``grams`` has an explicit ``probability`` that overrides the ``inherited`` one. Any
    other symbol gets the parent's probability times the node's ``backoff``, which normalizes the
    distribution. Only n-grams whose context is in ``nodes`` belong to the tree.
    """

    nodes: DataFrame
    grams: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree: ``root`` holds each symbol's unigram ``probability``, and ``levels`` the nodes by depth."""

    root: DataFrame
    levels: tuple[Level, ...]

    @classmethod
    def grown(
        cls,
        counts: DataFrame,
        root_probability: Column,
        max_depth: int,
        prior_weight: float,
        min_gain: float,
    ) -> SuffixTree:
        """Build the tree from materialized n-grams with ``length`` and ``count`` columns.

        Counts are smoothed towards the parent's distribution with ``prior_weight`` pseudo-counts.
        A node diverges if its Kullback-Leibler divergence from the parent, times its count, is at
        least ``min_gain`` nats per explicit symbol. The tree is pruned to the diverging nodes and
        their ancestors.
        """
        probability = F.col("probability")
        inherited = F.col("inherited")
        grams_by_depth = [
            counts.where(F.col("length") == 1).withColumn(
                "probability", root_probability
            )
        ]
        for depth in range(1, max_depth + 1):
            parents = grams_by_depth[-1].select(
                *SYMBOL_COLUMNS[:depth], probability.alias("inherited")
            )
            contexts = grams_by_depth[-1].select(
                *_as_context(depth), F.col("count").alias("total")
            )
            grams = counts.where(F.col("length") == depth + 1).select(
                *SYMBOL_COLUMNS[: depth + 1], "count"
            )
            grams = grams.join(parents.hint("merge"), SYMBOL_COLUMNS[:depth])
            grams = grams.join(contexts.hint("merge"), SYMBOL_COLUMNS[1 : depth + 1])
            smoothed = (F.col("count") + prior_weight * inherited) / (
                F.col("total") + prior_weight
            )
            grams_by_depth.append(
                checkpoint_and_release_shuffles(
                    grams.withColumn("probability", smoothed)
                )
            )

        remaining_mass, parent_remaining_mass = (
            F.greatest(1 - _fixed_point_sum(column, 62), F.lit(1e-15))
            for column in (probability, inherited)
        )
        backoff = remaining_mass / parent_remaining_mass
        divergence = _fixed_point_sum(
            probability * F.log(probability / inherited), 54
        ) + remaining_mass * F.log(backoff)
        diverges = F.max("total") * divergence >= min_gain * F.count("*")
        levels: list[Level] = []
        for depth in range(max_depth, 0, -1):
            context_cols = SYMBOL_COLUMNS[1 : depth + 1]
            is_retained = F.col("diverges")
            nodes = (
                grams_by_depth[depth]
                .groupBy(*context_cols)
                .agg(backoff.alias("backoff"), diverges.alias("diverges"))
            )
            if levels:
                parents = (
                    levels[0]
                    .nodes.groupBy(*context_cols)
                    .agg(F.count("*").alias("children"))
                )
                nodes = nodes.join(parents.hint("merge"), context_cols, "left")
                is_retained = is_retained | (F.col("children") > 0)
            levels.insert(
                0,
                Level(
                    checkpoint_and_release_shuffles(
                        nodes.where(is_retained).select(*context_cols, "backoff")
                    ),
                    grams_by_depth[depth],
                ),
            )
        return cls(grams_by_depth[0], tuple(levels))

    def weights(self) -> DataFrame:
        """Return n-grams and contexts with a log10 ``weight`` scaled by ``LOG_FIXED_POINT_SCALE``.

        Summing the weights of all occurrences in a text gives its log-likelihood gain over the root
        when each symbol is predicted from its longest retained context. A context applies its backoff
        to any following symbol, and an explicit n-gram replaces that with its own probability.
        """
        factor_dfs = [
            self.root.select(*SYMBOL_COLUMNS, F.lit(1.0).alias("factor")).limit(0)
        ]
        for depth, level in enumerate(self.levels, 1):
            # Skip empty levels: Spark would shuffle their n-grams before detecting that the join is empty.
            if level.nodes.isEmpty():
                continue
            context_cols = SYMBOL_COLUMNS[1 : depth + 1]
            factor = (
                F.col("probability") / F.col("inherited") / F.col("backoff")
            ).alias("factor")
            retained_grams = level.grams.join(level.nodes.hint("merge"), context_cols)
            factor_dfs.append(
                retained_grams.select(
                    *_pad_symbol_columns(SYMBOL_COLUMNS[: depth + 1]), factor
                )
            )
            factor_dfs.append(
                level.nodes.select(
                    *_pad_symbol_columns(context_cols), F.col("backoff").alias("factor")
                )
            )
        weight = F.rint(F.log10("factor") * LOG_FIXED_POINT_SCALE).cast("long")
        return reduce(DataFrame.unionByName, factor_dfs).select(
            *SYMBOL_COLUMNS, weight.alias("weight")
        )
