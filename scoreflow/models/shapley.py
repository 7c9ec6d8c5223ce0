"""Exact Shapley values of a boosted model's margin, against a background dataset of any size.

The value of a feature coalition is the mean margin of the background rows after those features are
replaced by the sample's. Such a hybrid row reaches a leaf only if every feature on the leaf's path
comes from a row that satisfies the path's conditions on it. A row can therefore be reduced to its
*miss pattern*: a bitmask of the path features whose conditions it fails. One pass counts background
rows by leaf and miss pattern. The counts yield a small lookup table per leaf, indexed by the sample's
own miss pattern, which avoids a cross join of samples and background rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.scoring import feature_matrix


def _iter_leaf_paths(
    model: BoostedTrees, matrix: np.ndarray
) -> Iterator[tuple[float, tuple[int, ...], np.ndarray]]:
    """Yield each leaf's value, the distinct features on its path, and every row's miss pattern."""
    mask_type = np.min_scalar_type((1 << len(matrix)) - 1).type
    for tree in model.trees:
        stack = [(0, (), np.zeros(matrix.shape[1], mask_type))]
        while stack:
            node_idx, path, miss_patterns = stack.pop()
            feature, threshold, left_node, right_node, leaf_value = tree[node_idx]
            if leaf_value is not None:
                yield leaf_value, path, miss_patterns
                continue
            path = path if feature in path else (*path, feature)
            bit = mask_type(1 << path.index(feature))
            goes_right = matrix[feature] > threshold
            stack += [
                (left_node, path, miss_patterns | goes_right * bit),
                (right_node, path, miss_patterns | ~goes_right * bit),
            ]


def _count_miss_patterns(
    model: BoostedTrees, background_df: DataFrame, starts: np.ndarray
) -> np.ndarray:
    """Return the total row count, followed by each leaf's counts per miss pattern at its offset in ``starts``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(starts[-1], np.int64)
        for batch in batches:
            counts[0] += batch.num_rows
            leaves = _iter_leaf_paths(model, feature_matrix(batch["features"]))
            for start, end, (_, _, miss_patterns) in zip(starts, starts[1:], leaves):
                counts[start:end] += np.bincount(miss_patterns, minlength=end - start)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "size": counts[nonzero_cells]})

    partial_counts_df = background_df.select("features").mapInArrow(
        count_partition, "cell bigint, size bigint"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("size").alias("size")).toArrow()
    )
    counts = np.zeros(starts[-1], np.int64)
    counts[totals["cell"].to_numpy()] = totals["size"].to_numpy()
    return counts


@cache
def _shapley_weights(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute Shapley weights for every pair of disjoint miss patterns over ``width`` features.

    Returns the sample patterns, the background patterns, and each feature's share of the leaf value.
    A feature that the background row misses adds the leaf value if it is the last such feature to be
    replaced and none that the sample misses was replaced earlier. The first feature replaced after
    that which the sample misses subtracts the value again.
    """
    positions = np.arange(width)
    miss_states = np.arange(3**width) // 3 ** positions[:, None] % 3
    sample_misses = miss_states == 1
    background_misses = miss_states == 2
    n_negative = sample_misses.sum(axis=0)
    n_positive = background_misses.sum(axis=0)
    factorials = np.array([float(factorial(n)) for n in range(width + 1)])
    ordering_prob = (
        factorials[n_positive]
        * factorials[n_negative]
        / factorials[n_positive + n_negative]
    )
    weights = ordering_prob * (
        background_misses / np.maximum(n_positive, 1)
        - sample_misses / np.maximum(n_negative, 1)
    )
    return (
        (1 << positions) @ sample_misses,
        (1 << positions) @ background_misses,
        weights,
    )


def _build_leaf_shapley_table(weighted_values: np.ndarray, width: int) -> np.ndarray:
    """Build a leaf's lookup table of Shapley values, indexed by path feature and sample miss pattern."""
    sample_patterns, background_patterns, weights = _shapley_weights(width)
    return np.array(
        [
            np.bincount(sample_patterns, row, 1 << width)
            for row in weights * weighted_values[background_patterns]
        ]
    )


@dataclass(frozen=True)
class Explainer:
    """A Shapley explainer holding a model and its mean background margin; its size depends only on the model."""

    model: BoostedTrees
    base_margin: float
    leaf_tables: Sequence[np.ndarray]

    @classmethod
    def fit(cls, model: BoostedTrees, background_df: DataFrame) -> "Explainer | None":
        """Fit on all of ``background_df``, whose ``features`` must be complete; return ``None`` if it is empty."""
        leaves = [
            (value, len(path))
            for value, path, _ in _iter_leaf_paths(
                model, np.empty((model.features_needed, 0))
            )
        ]
        starts = np.cumsum([1, *(1 << width for _, width in leaves)])
        (row_count,), *counts = np.split(
            _count_miss_patterns(model, background_df, starts), starts[:-1]
        )
        if not row_count:
            return None
        weighted_values = [
            value * leaf_counts / row_count
            for (value, _), leaf_counts in zip(leaves, counts)
        ]
        tables = [
            _build_leaf_shapley_table(values, width)
            for values, (_, width) in zip(weighted_values, leaves)
        ]
        return cls(
            model,
            model.base_score + sum(float(values[0]) for values in weighted_values),
            tables,
        )

    def contributions(self, feature_names: Sequence[str]) -> Column:
        """Return a struct of Shapley values for complete ``features``, named in order by ``feature_names``."""
        model, tables = self.model, self.leaf_tables

        @F.arrow_udf(
            StructType([StructField(name, DoubleType()) for name in feature_names])
        )
        def shapley_values(features: pa.Array) -> pa.Array:
            matrix = feature_matrix(features)
            values = np.zeros(matrix.shape)
            for (_, path, miss_patterns), table in zip(
                _iter_leaf_paths(model, matrix), tables
            ):
                indices = miss_patterns.astype(np.intp)
                for feature, table_row in zip(path, table):
                    values[feature] += table_row.take(indices)
            return pa.StructArray.from_arrays(list(values), list(feature_names))

        return shapley_values("features")
