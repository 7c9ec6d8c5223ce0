"""Measure feature drift from a baseline with the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.operators.ordering import exact_quantiles, unpivot_columns
from scoreflow.session import reliable_checkpoint
from scoreflow.wine import MEASURES

BIN_COUNT = 10

# Pseudocount added to every bin, so that empty bins have a finite logarithm.
_SMOOTHING = 0.5

_COLUMNS = [f"features.{name}" for name in MEASURES]


def _compute_baseline_bins(baseline_df: DataFrame) -> DataFrame:
    """Return one row per measure, with its upper bin edges (``ends``) and per-bin row counts (``expected``)."""
    deciles_df = exact_quantiles(baseline_df, _COLUMNS, BIN_COUNT).where("cut_no > 0")
    cut_points = F.sort_array(F.collect_list(F.struct("cut_no", "value", "rows_up_to")))
    return (
        deciles_df.groupBy("column_no")
        .agg(cut_points.alias("cuts"))
        .selectExpr(
            "column_no",
            "cuts.value AS ends",
            "transform(cuts, (cut, no) -> cut.rows_up_to - nvl(get(cuts, no - 1).rows_up_to, 0)) AS expected",
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _smoothed_proportions(counts_col: str) -> Column:
    smoothed_counts = F.transform(counts_col, lambda count: count + _SMOOTHING)
    return F.transform(
        smoothed_counts, lambda count: count / _array_sum(smoothed_counts)
    )


def population_stability_index(
    baseline_df: DataFrame, observed_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute the PSI of each group in ``observed_df`` against ``baseline_df``; both need complete ``features``.

    Returns one row per group and measure, with ``feature_name``, the group's ``row_count`` and ``psi``.
    Bin edges are the baseline's exact deciles. An empty baseline produces an empty result.
    """
    # Safe to broadcast: one row per measure, regardless of the baseline's size.
    bins_df = F.broadcast(reliable_checkpoint(_compute_baseline_bins(baseline_df)))
    bin_no = sum(
        (F.col("value") > F.col("ends")[i]).cast("int") for i in range(BIN_COUNT - 1)
    )
    observed_counts = F.array(
        *(F.count_if(F.col("bin_no") == i) for i in range(BIN_COUNT))
    )
    counts_df = (
        unpivot_columns(observed_df, _COLUMNS, keep=[group_col])
        .join(bins_df, "column_no")
        .withColumn("bin_no", bin_no)
        .groupBy(group_col, "column_no")
        .agg(observed_counts.alias("found"), F.count("*").alias("row_count"))
    )
    psi_terms = F.zip_with(
        _smoothed_proportions("found"),
        _smoothed_proportions("expected"),
        lambda p, q: (p - q) * F.ln(p / q),
    )
    feature_name = F.lit(list(MEASURES))[F.col("column_no")]
    return counts_df.join(bins_df, "column_no").select(
        group_col,
        feature_name.alias("feature_name"),
        "row_count",
        _array_sum(psi_terms).alias("psi"),
    )
