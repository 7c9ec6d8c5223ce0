"""Training data cached on the executors for the many short passes of gradient boosting.

Boosting is sequential: each level of each tree aggregates over all rows, using the margins from the
previous trees. The rows are therefore cached once as compact NumPy blocks, and each pass reduces them
to a small array. The blocks are stored in an RDD because planning a DataFrame query costs three times
as much as one such pass.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.models.trees import QUANTIZATION_STEP, Tree, predict_tree
from scoreflow.operators.scoring import feature_matrix
from scoreflow.session import ensure_checkpoint_dir

MAX_BLOCK_ROWS = 1 << 17

_MIN_TASK_ROWS = 16_000
_MAX_TASK_ROWS = 20_000_000
_MAX_SORTED_TASK_ROWS = 2_000_000
_REDUCE_FAN_IN = 32

# New trees are applied to the cached margins on the fly until this many trigger a cache refresh.
_TREES_PER_CACHING = 6
_CACHINGS_PER_CHECKPOINT = 8


class Block(NamedTuple):
    """A columnar block of up to ``MAX_BLOCK_ROWS`` training rows.

    ``matrix`` has shape (features, rows). ``cached_margins`` holds one array per model and excludes
    that model's ``new_trees``. Blocks from :class:`SortedRows` are sorted by one ``feature`` and
    store each distinct row's occurrence count in ``copies``.
    """

    new_trees: Mapping[int, Sequence[Tree]]
    matrix: np.ndarray
    labels: np.ndarray
    cached_margins: Mapping[int, np.ndarray]
    feature: int | None = None
    copies: np.ndarray | None = None

    def margins(self, model_no: int) -> np.ndarray:
        """Return each row's margin from all completed trees of the given model."""
        cached = self.cached_margins[model_no]
        margins = cached * (QUANTIZATION_STEP if cached.dtype == np.int32 else 1.0)
        for tree in self.new_trees[model_no]:
            margins += predict_tree(tree, self.matrix)
        return margins

    def part(self, rows: np.ndarray, model_no: int) -> Block:
        """Return the rows at the given indices, with margins for the given model only."""
        margins = {model_no: self.cached_margins[model_no].take(rows)}
        return Block(
            self.new_trees,
            self.matrix.take(rows, axis=1),
            self.labels.take(rows),
            margins,
        )


# Called with a partition index and that partition's blocks.
Task = Callable[[int, Iterator[Block]], object]


class PrepickledFunction:
    """A function wrapper that is pickled only once, since repeated serialization would slow short passes."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self._function)


def gradients(labels: np.ndarray, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual ``y - p`` and the Hessian ``p * (1 - p)`` of the log loss for each row."""
    with np.errstate(over="ignore"):
        probabilities = 1 / (1 + np.exp(-margins))
    return labels - probabilities, probabilities * (1 - probabilities)


def _downcast_margins(margins: np.ndarray) -> np.ndarray:
    """Encode margins as int32 multiples of ``QUANTIZATION_STEP`` if lossless, so each pass reads less data."""
    with np.errstate(invalid="ignore"):
        quantized = (margins / QUANTIZATION_STEP).astype(np.int32)
    return (
        quantized if np.array_equal(quantized * QUANTIZATION_STEP, margins) else margins
    )


def _update_margins(block: tuple, new_trees: Mapping[int, Sequence[Tree]]) -> tuple:
    """Apply new trees to a cached block's margins. The block is a plain tuple so any worker can unpickle it."""
    matrix, labels, _, *rest = block
    return (
        matrix,
        labels,
        {i: _downcast_margins(Block(new_trees, *block).margins(i)) for i in new_trees},
        *rest,
    )


@PrepickledFunction
def _run_task(
    task_no: int,
    blocks: Iterator[tuple],
    task: Task,
    new_trees: Mapping[int, Sequence[Tree]],
) -> list:
    return [task(task_no, (Block(new_trees, *block) for block in blocks))]


def _task_count(rows: DataFrame, row_count: int, max_task_rows: int) -> int:
    """Choose the number of tasks: one per core, adjusted to avoid very small or very large partitions."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_TASK_ROWS),
    )
    return max(2, parallelism, math.ceil(row_count / max_task_rows))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), MAX_BLOCK_ROWS):
            yield batch.slice(start, MAX_BLOCK_ROWS)


def _group_batches_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into blocks of up to ``MAX_BLOCK_ROWS`` rows to amortize NumPy's per-call overhead."""
    buffer = []
    for batch in _slice_batches(batches):
        if sum(map(len, buffer)) + len(batch) > MAX_BLOCK_ROWS:
            yield buffer
            buffer = []
        buffer.append(batch)
    if buffer:
        yield buffer


def _as_bytes(**arrays: np.ndarray | pa.Array) -> dict[str, list[bytes]]:
    return {name: [np.asarray(values).tobytes()] for name, values in arrays.items()}


def _deserialize_block(
    row, matrix_type: np.dtype, base_scores: Sequence[float]
) -> tuple:
    labels = np.frombuffer(row["labels"], bool)
    matrix = np.frombuffer(row["matrix"], matrix_type).reshape(-1, len(labels))
    extra_fields = (
        (row["feature"], np.frombuffer(row["copies"], np.int64))
        if "feature" in row
        else ()
    )
    margins = {
        i: _downcast_margins(np.full(len(labels), score, float))
        for i, score in enumerate(base_scores)
    }
    return matrix, labels, margins, *extra_fields


class _CachedRows:
    """Cached labelled rows and their margins for one or more models being trained.

    Use as a context manager to unpersist the cache on exit. A lost block is recomputed from the
    input or from the last checkpoint in the shared checkpoint directory.
    """

    def __init__(
        self,
        serialized_df: DataFrame,
        matrix_type: np.dtype,
        base_scores: Sequence[float],
    ) -> None:
        ensure_checkpoint_dir(serialized_df.sparkSession)
        blocks = serialized_df.rdd.map(
            partial(
                _deserialize_block, matrix_type=matrix_type, base_scores=base_scores
            )
        )
        self._cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._new_trees = {model_no: [] for model_no in range(len(base_scores))}
        self._cachings = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def for_blocks(self, tree: Tree) -> Tree:
        """Convert the tree to plain tuples, with thresholds that apply to a block's ``matrix``."""
        return [tuple(node) for node in tree]

    def add_tree(self, model_no: int, tree: Tree) -> None:
        """Include a completed tree in the model's margins, starting with the next pass."""
        self._new_trees[model_no].append(self.for_blocks(tree))

    def drop_model(self, model_no: int) -> None:
        """Stop tracking margins for a model that later passes no longer need."""
        self._new_trees.pop(model_no, None)

    @contextmanager
    def _one_pass(self, task: Task) -> Iterator[RDD]:
        """Yield an RDD of per-partition results. Evaluating it also refreshes the cached margins when due."""
        stale_rdd = None
        if max(map(len, self._new_trees.values())) >= _TREES_PER_CACHING:
            stale_rdd = self._cached
            self._cached = stale_rdd.map(
                partial(_update_margins, new_trees=self._new_trees)
            )
            self._cached.persist(StorageLevel.MEMORY_AND_DISK)
            self._new_trees = {model_no: [] for model_no in self._new_trees}
            self._cachings += 1
            if self._cachings % _CACHINGS_PER_CHECKPOINT == 0:
                self._cached.checkpoint()
        try:
            yield self._cached.mapPartitionsWithIndex(
                partial(_run_task, task=task, new_trees=self._new_trees)
            )
        finally:
            if stale_rdd is not None:
                stale_rdd.unpersist()


class BinnedRows(_CachedRows):
    """Cached rows with each feature encoded as a zero-based bin index.

    ``edges`` holds each feature's upper bin edges in ascending order. The last edge must be at least
    the feature's maximum value.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        edges: Sequence[np.ndarray],
        base_scores: Sequence[float],
    ) -> None:
        self.bin_ends = [
            (feature, float(edge))
            for feature, bin_edges in enumerate(edges)
            for edge in bin_edges
        ]
        self.bin_counts = list(map(len, edges))
        self._bin_nos = dict(
            zip(self.bin_ends, (i for count in self.bin_counts for i in range(count)))
        )
        bin_dtype = np.min_scalar_type(max(self.bin_counts))

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, _group_batches_into_blocks(batches)):
                columns = zip(edges, feature_matrix(batch["features"]))
                bins = np.stack(
                    [
                        np.searchsorted(bin_edges, values).astype(bin_dtype)
                        for bin_edges, values in columns
                    ]
                )
                yield pa.record_batch(_as_bytes(matrix=bins, labels=batch["label"]))

        rows, num_tasks = rows.select("features", "label"), _task_count(
            rows, row_count, _MAX_TASK_ROWS
        )
        # Coalescing avoids a shuffle, but only balances partition sizes when there are many input partitions.
        can_coalesce = rows.rdd.getNumPartitions() >= 4 * max(
            num_tasks, rows.sparkSession.sparkContext.defaultParallelism
        )
        rows = rows.coalesce(num_tasks) if can_coalesce else rows.repartition(num_tasks)
        self._reduce_depth = math.ceil(math.log(num_tasks, _REDUCE_FAN_IN))
        super().__init__(
            rows.mapInArrow(serialize_blocks, "matrix binary, labels binary"),
            bin_dtype,
            base_scores,
        )

    def for_blocks(self, tree: Tree) -> Tree:
        return [
            (feature, self._bin_nos.get((feature, threshold)), *rest)
            for feature, threshold, *rest in tree
        ]

    def total(
        self, statistic: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``statistic`` over all blocks in one pass, using a tree reduction if there are many partitions."""
        with self._one_pass(
            lambda _, blocks: sum(map(statistic, blocks))
        ) as partial_sums:
            if self._reduce_depth == 1:
                return np.broadcast_to(sum(partial_sums.collect()), shape)
            return np.broadcast_to(
                partial_sums.treeReduce(operator.add, self._reduce_depth), shape
            )


class SortedRows(_CachedRows):
    """Deduplicated rows, replicated once per feature and range-partitioned by feature and value.

    The rows are sorted once. Each replica carries all of the row's features and margins, so later
    passes need no shuffle. A hash tiebreaker spreads skewed values across several partitions.
    """

    def __init__(
        self, rows: DataFrame, row_count: int, base_scores: Sequence[float]
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                feature_ranges = np.unique(
                    batch["feature"].to_numpy(), return_index=True, return_counts=True
                )
                for feature, start, count in zip(*feature_ranges):
                    feature_batch = batch.slice(start, count)
                    matrix = feature_matrix(feature_batch["features"])
                    arrays = _as_bytes(
                        matrix=matrix,
                        labels=feature_batch["label"],
                        copies=feature_batch["count"],
                    )
                    yield pa.record_batch({**arrays, "feature": [int(feature)]})

        num_tasks = _task_count(
            rows,
            row_count * len(rows.schema["features"].dataType),
            _MAX_SORTED_TASK_ROWS,
        )
        distinct_df = (
            rows.groupBy("features", "label")
            .count()
            .withColumn("tie", F.xxhash64("features", "label"))
        )
        df = distinct_df.selectExpr(
            "*", "posexplode(array(features.*)) AS (feature, value)"
        )
        df = df.repartitionByRange(
            num_tasks, "feature", "value", "tie"
        ).sortWithinPartitions("feature", "value")
        serialized_df = df.mapInArrow(
            serialize_blocks,
            "matrix binary, labels binary, copies binary, feature long",
        )
        super().__init__(serialized_df, np.dtype(float), base_scores)

    def by_task(self, task: Task) -> list:
        """Run ``task`` on each partition in one pass and return the results in partition order."""
        with self._one_pass(task) as results:
            return results.collect()
