"""Single-pass quantiles over all rows, using summaries whose merge is order-independent.

A summary is a histogram that bins values by their leading bits, dropping the fewest trailing bits
needed to bound the number of bins. That number depends only on the set of values, so results are
deterministic across reruns, unlike Spark's built-in sketches. If no bits are dropped, the quantiles
are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.operators.ordering import exact_quantiles
from scoreflow.partitioning import coalesce_scan

# Maximum overshoot of a cut point's rank, as a fraction of the rows in one quantile bucket.
RANK_TOLERANCE = 1 / 8

_CELLS_PER_PART = 128
_MERGE_FAN_IN = 16
_SUMMARY_SCHEMA = "column_no long, dropped_bits long, lows array<double>, highs array<double>, counts array<long>"


class _Summary(NamedTuple):
    """Histogram bins in ascending order, each with its minimum, maximum and row count."""

    dropped_bits: int
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray


def _merge_summaries(summaries: Sequence[_Summary], max_bins: int) -> _Summary:
    input_dropped_bits, *fields = zip(*summaries)
    lows, highs, counts = map(np.concatenate, fields)
    order = np.argsort(lows)
    dropped_bits = max(input_dropped_bits)
    bits = lows[order].view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if len(bit_diffs) >= max_bins:
        dropped_bits = max(
            dropped_bits,
            int(np.partition(bit_diffs, -max_bins)[-max_bins]).bit_length(),
        )
    bin_starts = np.flatnonzero(np.append(True, bit_diffs >> dropped_bits != 0))
    highs = np.maximum.reduceat(highs[order], bin_starts)
    counts = np.add.reduceat(counts[order], bin_starts)
    return _Summary(dropped_bits, lows[order[bin_starts]], highs, counts)


def _merge_by_column(
    summaries: Iterable[tuple[int, _Summary]], max_bins: int
) -> dict[int, _Summary]:
    merged: dict[int, _Summary] = {}
    for column_no, summary in summaries:
        merged[column_no] = _merge_summaries(
            [summary, merged[column_no]] if column_no in merged else [summary], max_bins
        )
    return merged


def _summarize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _Summary]]:
    for batch in filter(len, batches):
        for column_no, column in enumerate(batch.columns):
            # Adding 0.0 normalizes -0.0 to 0.0, so both have the same bit pattern.
            values, counts = np.unique(column.to_numpy() + 0.0, return_counts=True)
            yield column_no, _Summary(0, values, values, counts)


def _serialize_summaries(summaries: dict[int, _Summary]) -> Iterator[pa.RecordBatch]:
    for column_no, summary in summaries.items():
        yield pa.RecordBatch.from_pylist(
            [{"column_no": column_no, **summary._asdict()}]
        )


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _Summary]]:
    for batch in batches:
        for column_no, dropped_bits, *fields in zip(*batch.columns):
            yield column_no.as_py(), _Summary(
                dropped_bits.as_py(), *(field.values.to_numpy() for field in fields)
            )


def _summarize_columns(
    rows: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[int, _Summary]:
    """Summarize each partition, then merge the summaries with a tree reduction."""
    values = rows.select(
        *(
            F.col(name).cast("double").alias(f"value_{i}")
            for i, name in enumerate(columns)
        )
    )
    values = coalesce_scan(values)
    num_partitions = values.rdd.getNumPartitions()
    serialized = values.mapInArrow(
        lambda batches: _serialize_summaries(
            _merge_by_column(_summarize_batches(batches), max_bins)
        ),
        _SUMMARY_SCHEMA,
    )
    while num_partitions > _MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        serialized = serialized.repartition(num_partitions).mapInArrow(
            lambda batches: _serialize_summaries(
                _merge_by_column(_deserialize_summaries(batches), max_bins)
            ),
            _SUMMARY_SCHEMA,
        )
    return _merge_by_column(
        _deserialize_summaries(serialized.toArrow().to_batches()), max_bins
    )


def _cuts_from_summary(summary: _Summary, num_buckets: int) -> np.ndarray | None:
    """Return the minimum and the upper bound of each bin holding a quantile, or None if one is too coarse."""
    cumulative_counts = summary.counts.cumsum()
    quantile_bins = np.searchsorted(
        cumulative_counts * num_buckets,
        np.arange(1, num_buckets + 1) * cumulative_counts[-1],
    )
    is_coarse = (summary.lows < summary.highs) & (
        summary.counts > RANK_TOLERANCE * cumulative_counts[-1] / num_buckets
    )
    return (
        None
        if is_coarse[quantile_bins].any()
        else np.union1d(summary.lows[:1], summary.highs[quantile_bins])
    )


def compute_quantile_cuts(
    rows: DataFrame, columns: Sequence[str], num_buckets: int
) -> list[np.ndarray]:
    """Return the distinct, ascending cut points that split each column into equal-frequency buckets.

    Columns must contain finite numbers. The first cut point is the column's minimum and the last is
    its maximum; empty input has none. A column whose summary can't meet ``RANK_TOLERANCE``, such as
    one with a narrow peak among widely spread values, falls back to exact, sort-based quantiles.
    """
    summaries = _summarize_columns(rows, columns, _CELLS_PER_PART * num_buckets)
    cuts = [
        _cuts_from_summary(summaries[i], num_buckets) if summaries else np.zeros(0)
        for i in range(len(columns))
    ]
    if fallback_indices := [
        i for i, column_cuts in enumerate(cuts) if column_cuts is None
    ]:
        exact_cuts = exact_quantiles(
            rows, [columns[i] for i in fallback_indices], num_buckets
        ).collect()
        for fallback_pos, i in enumerate(fallback_indices):
            cuts[i] = np.unique(
                [cut.value for cut in exact_cuts if cut.column_no == fallback_pos]
            )
    return cuts
