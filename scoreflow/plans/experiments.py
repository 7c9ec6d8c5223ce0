"""Reports on tracked training runs, and a job that upserts newly logged metrics into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.models.search import SearchSpace
from scoreflow.operators.joins import skew_safe_anti_join
from scoreflow.operators.runs import (
    TUNED_PARAMS,
    best_run,
    get_top_runs,
    upsert_metrics,
    with_run_results,
)
from scoreflow.session import reliable_checkpoint
from scoreflow.sources.tables import read_table
from scoreflow.workspace import Workspace


def read_run_results(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's runs with ``test_auc`` and the tuned hyperparameters as columns."""
    return with_run_results(read_table(spark, source, "experiment_runs"))


def top_runs(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` runs per experiment, ranked by test AUC."""
    return get_top_runs(read_run_results(spark, source), "experiment_id", count).select(
        "experiment_id", "run_rank", "run_id", "start_time", "test_auc", *TUNED_PARAMS
    )


def best_trial_per_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the lowest-loss trial of each hyperparameter search, even if its parent run was deleted."""
    runs = read_run_results(spark, source)
    searches = (
        runs.where("parent_run_id IS NOT NULL")
        .groupBy(F.col("parent_run_id").alias("search_run_id"))
        .agg(
            F.count("*").alias("trials"),
            F.count("test_auc").alias("measured_trials"),
            best_run("run_id", "test_auc", *TUNED_PARAMS).alias("best"),
        )
    )
    search_names = runs.selectExpr("run_id AS search_run_id", "run_name AS search_name")
    return searches.join(search_names, "search_run_id", "left").selectExpr(
        "search_run_id",
        "search_name",
        "trials",
        "measured_trials",
        "best.run_id AS best_run_id",
        "-best.test_auc AS loss",
        *(f"best.{name}" for name in TUNED_PARAMS),
    )


def tuning_gain_per_experiment(spark: SparkSession, source: str) -> DataFrame:
    """Compare the test AUC of each experiment's best tuned and best untuned runs."""
    is_tuned = F.col("parent_run_id").isNotNull()
    untuned_auc = F.when(~is_tuned, F.col("test_auc"))
    tuned_auc = F.when(is_tuned, F.col("test_auc"))
    experiment_stats = (
        read_run_results(spark, source)
        .groupBy("experiment_id")
        .agg(
            F.count(untuned_auc).alias("plain_runs"),
            F.count(tuned_auc).alias("tuned_runs"),
            F.max(untuned_auc).alias("best_plain_auc"),
            F.max(tuned_auc).alias("best_tuned_auc"),
        )
    )
    gain = F.col("best_tuned_auc") - F.col("best_plain_auc")
    return experiment_stats.withColumns({"gain": gain, "tuning_helped": gain > 0})


def merge_metric_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest logged value of each metric into the target's ``experiment_runs``.

    Source runs missing from that table are added first. Log entries for unknown runs go to
    ``metric_log_quarantine``. Returns one row per run and metric, with its merge ``outcome``.
    """
    workspace = Workspace.open(spark, target)
    table = workspace.table("experiment_runs")
    runs = read_table(spark, source, "experiment_runs")
    if table.exists():
        runs = table.read().unionByName(
            runs.join(table.read(), "run_id", "left_anti"), allowMissingColumns=True
        )
    metric_log = read_table(spark, source, "metric_log")
    workspace.table("metric_log").quarantine.replace(
        skew_safe_anti_join(metric_log, runs, "run_id")
    )
    merged = reliable_checkpoint(upsert_metrics(runs, metric_log))
    table.replace(merged.drop("outcomes"))
    metric_outcomes_sql = """transform(map_entries(metrics), metric -> struct(
        metric.key AS metric_name,
        metric.value AS metric_value,
        coalesce(outcomes[metric.key], 'kept') AS outcome))"""
    return merged.select("run_id", F.inline(F.expr(metric_outcomes_sql)))


def sample_search_space(
    spark: SparkSession, source: str, trials: int = 200, seed: int = 0
) -> DataFrame:
    """Sample reproducible trial hyperparameters from the search space for every experiment."""
    experiments = (
        read_table(spark, source, "experiment_runs").select("experiment_id").distinct()
    )
    return SearchSpace().draw(experiments, trials, seed)


JOBS = (
    top_runs,
    best_trial_per_search,
    tuning_gain_per_experiment,
    merge_metric_log,
    sample_search_space,
)
