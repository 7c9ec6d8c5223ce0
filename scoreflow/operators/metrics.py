"""Binary classification metrics, computed from rows with a ``margin`` and a boolean ``label``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.numbers import log_loss, logistic
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.ordering import with_running_sums
from scoreflow.operators.scoring import feature_matrix
from scoreflow.session import reliable_checkpoint

# Histogram bins for the approximate AUC. Margins beyond the limit are clamped to the outermost bins.
_CELLS_PER_UNIT = 256
_MARGIN_LIMIT = 32


def _label_counts() -> list[Column]:
    return [
        F.count_if("label").alias("positives"),
        F.expr("count_if(NOT label)").alias("negatives"),
    ]


def _auc_aggregates() -> list[Column]:
    """Build the Mann-Whitney AUC aggregates over label counts.

    ``negatives_up_to`` must be the running count of negatives in ascending margin order. It may
    start at any offset, as it does when other groups precede this one. Pairs are counted as
    decimals because the count overflows a bigint at a few billion rows.
    """
    positives = "cast(positives AS decimal(19, 0))"
    negatives_below = "(negatives_up_to - negatives)"
    twice_u_statistic = f"sum({positives} * (2 * {negatives_below} + negatives)) - 2 * min({negatives_below}) * sum({positives})"
    auc = (
        f"try_divide(double({twice_u_statistic}), 2D * sum(positives) * sum(negatives))"
    )
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.expr(auc).alias("auc"),
    ]


def exact_auc(scored: DataFrame, by: str) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, with the counts ``positives`` and ``negatives``.

    Ties count as half. Equal margins are aggregated before the shuffle, and large groups are spread
    across many tasks. ``auc`` is null for a group that is missing either class.
    """
    points = scored.groupBy(by, "margin").agg(*_label_counts())
    points, _ = with_running_sums(
        points, [by, "margin"], {"negatives_up_to": "negatives"}
    )
    return points.groupBy(by).agg(*_auc_aggregates())


def approximate_auc(scored: DataFrame, by: str, tolerance: float = 0.005) -> DataFrame:
    """Approximate :func:`exact_auc` within the relative ``tolerance``, using a bounded histogram.

    Only pairs that share a bin containing distinct margins contribute error, at most 0.5 each, so
    the histogram provides its own error bound. Groups whose bound exceeds the tolerance fall back
    to the exact computation.
    """
    margin_bin = F.expr(
        f"floor(greatest(least(margin, {_MARGIN_LIMIT}), -{_MARGIN_LIMIT}) * {_CELLS_PER_UNIT})"
    )
    histogram = scored.groupBy(by, margin_bin.alias("cell")).agg(
        *_label_counts(), F.expr("min(margin) < max(margin)").alias("mixed")
    )
    bin_window = Window.partitionBy(by).orderBy("cell")
    error_bound = F.expr("sum(if(mixed, 0.5D * positives * negatives, 0))").alias(
        "doubtful_wins"
    )
    estimates = reliable_checkpoint(
        histogram.withColumn("negatives_up_to", F.sum("negatives").over(bin_window))
        .groupBy(by)
        .agg(*_auc_aggregates(), error_bound)
    )
    u_lower_bound = "(auc * positives * negatives - doubtful_wins)"
    exceeds_tolerance = F.expr(
        f"(doubtful_wins > {tolerance} * {u_lower_bound}) IS TRUE"
    )
    accepted_estimates = estimates.where(~exceeds_tolerance).drop("doubtful_wins")
    fallback_groups = [
        group for (group,) in estimates.where(exceeds_tolerance).select(by).collect()
    ]
    if not fallback_groups:
        return accepted_estimates
    return accepted_estimates.unionByName(
        exact_auc(scored.where(F.col(by).isin(fallback_groups)), by)
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct margin in descending order."""
    points = scored.groupBy("margin").agg(*_label_counts(), F.lit(1).alias("one"))
    points, totals = with_running_sums(
        points,
        [F.desc("margin")],
        {
            "point_no": "one",
            "true_positives": "positives",
            "false_positives": "negatives",
        },
    )

    def rate(count_col: str) -> Column:
        return F.try_divide(count_col, F.lit(totals[count_col]))

    return points.select(
        "point_no",
        logistic(F.col("margin")).alias("threshold"),
        "true_positives",
        "false_positives",
        rate("true_positives").alias("true_positive_rate"),
        rate("false_positives").alias("false_positive_rate"),
        F.expr("true_positives / (true_positives + false_positives)").alias(
            "precision_score"
        ),
    )


def confusion_metrics(scored: DataFrame, by: str) -> DataFrame:
    """Compute each group's confusion matrix at probability threshold 0.5, its derived metrics and log loss."""
    counts = scored.groupBy(by).agg(
        F.expr("count_if(margin > 0 AND label)").alias("tp"),
        F.expr("count_if(margin > 0 AND NOT label)").alias("fp"),
        F.expr("count_if(margin <= 0 AND NOT label)").alias("tn"),
        F.expr("count_if(margin <= 0 AND label)").alias("fn"),
        F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
    )
    return counts.selectExpr(
        by,
        "tp AS true_positives",
        "fp AS false_positives",
        "tn AS true_negatives",
        "fn AS false_negatives",
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score",
        "log_loss",
    )


def calibration(scored: DataFrame, num_bins: int) -> DataFrame:
    """Compare predicted probabilities with observed positive rates in equal-width probability bins.

    Returns one row per non-empty ``band_no``, with ``band_rows``, ``mean_probability`` and ``positive_share``.
    """
    probability = logistic(F.col("margin"))
    bin_index = F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    return scored.groupBy(bin_index.alias("band_no")).agg(
        F.count("*").alias("band_rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
    )


def compute_staged_losses(df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Compute ``log_loss`` and ``wrong_rows`` at each boosting stage ``n_trees``, from 0 to all trees.

    ``df`` must have ``features`` and ``label``. Each task makes a single pass over the trees and
    emits one partial sum per stage, rather than one row per sample and stage.
    """
    stage_count = len(model.trees) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(stage_count)
        error_counts, row_counts = np.zeros((2, stage_count), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            row_counts += len(labels)
            for stage, margins in enumerate(
                model.staged_margins(feature_matrix(batch["features"]))
            ):
                losses[stage] += np.logaddexp(
                    0, np.where(labels, -margins, margins)
                ).sum()
                error_counts[stage] += np.count_nonzero((margins > 0) != labels)
        stages = np.arange(stage_count, dtype=np.int32)
        yield pa.record_batch(
            {
                "n_trees": stages,
                "loss": losses,
                "wrong": error_counts,
                "seen": row_counts,
            }
        )

    partial_sums = df.select("features", "label").mapInArrow(
        compute_partial_sums, "n_trees int, loss double, wrong bigint, seen bigint"
    )
    all_stages = df.sparkSession.range(stage_count, numPartitions=1).selectExpr(
        "int(id) AS n_trees", "0D AS loss", "0L AS wrong", "0L AS seen"
    )
    return (
        partial_sums.unionByName(all_stages)
        .groupBy("n_trees")
        .agg(
            F.expr("try_divide(sum(loss), sum(seen))").alias("log_loss"),
            F.sum("wrong").alias("wrong_rows"),
        )
    )
