"""Rank recorded training runs and upsert logged metrics into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.functions.numbers import finite_or_null

TUNED_PARAMS = ("n_estimators", "max_depth", "learning_rate")


def with_run_results(runs: DataFrame) -> DataFrame:
    """Add ``test_auc`` (null if missing or non-finite) and the tuned hyperparameters as strings."""
    params = {name: F.col("params")[name] for name in TUNED_PARAMS}
    return runs.withColumns(
        {"test_auc": finite_or_null("metrics['test_auc']"), **params}
    )


def get_top_runs(runs: DataFrame, by: str, limit: int) -> DataFrame:
    """Return the top ``limit`` runs per group, with their ``run_rank``.

    Runs are ranked by ``test_auc`` descending, nulls last. Ties are broken by latest start time,
    then lowest id. Spark also applies the limit before the shuffle, so each task shuffles at most
    ``limit`` runs per group, regardless of group size.
    """
    rank_window = Window.partitionBy(by).orderBy(
        F.desc_nulls_last("test_auc"), F.desc("start_time"), "run_id"
    )
    return runs.withColumn("run_rank", F.row_number().over(rank_window)).where(
        F.col("run_rank") <= limit
    )


def best_run(*columns: str) -> Column:
    """Aggregate to the ``columns`` of the run that :func:`get_top_runs` ranks first, or null if it has no AUC."""
    sort_key = F.expr(
        "if(test_auc IS NULL, NULL, struct(-test_auc, -unix_micros(start_time), run_id))"
    )
    return F.min_by(F.struct(*columns), sort_key)


def get_latest_metrics(metric_log: DataFrame) -> DataFrame:
    """Return the latest log entry for each run and metric, breaking ties by highest ``entry_id``."""
    latest_entry = F.max(F.struct("logged_at", "entry_id", "metric_value")).alias(
        "newest"
    )
    key_columns = ("run_id", "metric_name")
    return (
        metric_log.groupBy(*key_columns)
        .agg(latest_entry)
        .select(*key_columns, "newest.*")
    )


def upsert_metrics(runs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Upsert the latest logged values into each run's ``metrics``, leaving other columns unchanged.

    Adds an ``outcomes`` map that marks each logged metric as ``updated`` or ``inserted``.
    """
    metrics_map = F.map_from_entries(
        F.collect_list(F.struct("metric_name", "metric_value"))
    )
    updates = (
        get_latest_metrics(metric_log)
        .groupBy("run_id")
        .agg(metrics_map.alias("reported"))
    )
    merged = F.expr("""coalesce(
            map_concat(map_filter(metrics, (name, _) -> NOT map_contains_key(reported, name)), reported),
            metrics, reported)""")
    outcomes = F.expr("""transform_values(reported,
            (name, _) -> if(map_contains_key(metrics, name), 'updated', 'inserted'))""")
    joined = runs.join(updates, "run_id", "left")
    return joined.withColumns({"outcomes": outcomes, "metrics": merged}).select(
        *runs.columns, "outcomes"
    )
