"""Batch jobs for scoring full tables and for auditing and repairing the scored wines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.times import utc_day
from scoreflow.models.registry import ModelVersion, Registry, version_number
from scoreflow.operators.events import (
    select_accepted,
    check_events,
    select_rejected,
    sort_out,
)
from scoreflow.operators.joins import with_group_aggregates
from scoreflow.operators.runs import with_run_results
from scoreflow.operators.samples import (
    filter_complete_samples,
    filter_incomplete_samples,
    with_features,
)
from scoreflow.operators.scoring import with_predictions
from scoreflow.session import cached
from scoreflow.sources.tables import read_table
from scoreflow.sources.topics import RECORD_ID, source_topic
from scoreflow.wine import FEATURES, MODEL_NAME, PREDICTION_COLUMN
from scoreflow.workspace import Workspace


def append_scored_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score ``inference_samples`` and append the results to ``scored_output`` as the next batch.

    The first run initializes the output table from the source's ``scored_wines``. Incomplete
    samples are quarantined. Returns the updated table.
    """
    model = Registry.of(spark, source, target).latest(model_name).model
    table = Workspace.open(spark, target).table("scored_output")
    if not table.exists():
        table.create(
            read_table(spark, source, "scored_wines").select(
                "batch_id", *FEATURES, PREDICTION_COLUMN
            )
        )
    (batch_id,) = table.read().selectExpr("coalesce(max(batch_id) + 1, 0)").first()
    samples = read_table(spark, source, "inference_samples")
    samples = samples.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    scored = with_predictions(filter_complete_samples(samples), model)
    table.append(scored.select(*FEATURES, PREDICTION_COLUMN, "batch_id"))
    table.quarantine.append(filter_incomplete_samples(samples))
    return table.read()


def backfill_topic_probabilities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score all retained topic records into ``topic_probabilities``, partitioned by UTC date.

    A rerun overwrites the output and quarantine partitions for every date present in the topic,
    even if the new partition is empty. Other partitions are left unchanged.
    """
    model = Registry.of(spark, source, target).latest(model_name).model
    table = Workspace.open(spark, target).table("topic_probabilities")
    event_date = utc_day("record_ts").alias("event_date")
    predictions = with_predictions(
        check_events(source_topic(spark, source).read()), model
    )
    # Score before caching so that each valid event takes only a few bytes in the cache.
    with cached(
        sort_out(predictions, [event_date, "probability", "prediction"])
    ) as records:
        scored = select_accepted(records).selectExpr(
            *RECORD_ID,
            "event_date",
            "probability AS probability_good",
            "1 - probability AS probability_other",
            "prediction",
        )
        rejected = select_rejected(records).select("*", event_date)
        event_dates = scored.select("event_date").union(rejected.select("event_date"))
        partition_dates = [day for (day,) in event_dates.distinct().collect()]
        table.replace_partitions(scored, "event_date", partition_dates)
        table.quarantine.replace_partitions(rejected, "event_date", partition_dates)
    return table.read().select(scored.columns)


def load_best_version(
    registry: Registry, runs: DataFrame, name: str
) -> ModelVersion | None:
    """Load the version with the highest test AUC, breaking ties by latest run start, then highest version."""
    evaluated_runs = with_run_results(runs).where("test_auc IS NOT NULL")
    candidates = (
        registry.versions(name)
        .select("run_id", "model_version")
        .join(evaluated_runs, "run_id")
    )
    ranked = candidates.orderBy(
        F.desc("test_auc"), F.desc("start_time"), version_number().desc()
    )
    best_row = ranked.select("model_version").first()
    return best_row and registry.load(name, best_row.model_version)


def refresh_predictions_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Overwrite ``predictions`` by scoring ``inference_samples`` with the best version by test AUC.

    If no version has a run with a test AUC, an empty table is written.
    """
    runs = read_table(spark, source, "experiment_runs")
    best_version = load_best_version(Registry.of(spark, source), runs, model_name)
    samples = filter_complete_samples(read_table(spark, source, "inference_samples"))
    if best_version is None:
        scored = samples.limit(0).selectExpr(
            "*", "false AS prediction", "0 AS model_version"
        )
    else:
        scored = with_predictions(samples, best_version.model).withColumn(
            "model_version", F.lit(best_version.number)
        )
    table = Workspace.open(spark, target).table("predictions")
    table.replace(
        scored.select("sample_id", "features.*", "prediction", "model_version")
    )
    return table.read()


def rescore_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Rescore ``scored_wines`` into ``rescored_wines`` with the latest model, flagging changed predictions."""
    model = Registry.of(spark, source, target).latest(model_name).model
    history = read_table(spark, source, "scored_wines").withColumnRenamed(
        PREDICTION_COLUMN, "old_prediction"
    )
    table = Workspace.open(spark, target).table("rescored_wines")
    table.replace(
        with_predictions(with_features(history), model).selectExpr(
            "batch_id",
            *FEATURES,
            "old_prediction",
            f"{PREDICTION_COLUMN} AS new_prediction",
            f"old_prediction != {PREDICTION_COLUMN} AS changed",
        )
    )
    return table.read()


def repair_replayed_batches(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate ``scored_wines`` into ``repaired_wines``, keeping the first append of each batch.

    Appends are identified by commit time, so legitimately identical rows are preserved.
    """
    history = read_table(spark, source, "scored_wines")
    with_first_append_ts = with_group_aggregates(
        history, "batch_id", F.min("appended_at").alias("first_appended_at")
    )
    first_appends = with_first_append_ts.where("appended_at <= first_appended_at")
    table = Workspace.open(spark, target).table("repaired_wines")
    table.replace(
        first_appends.select("batch_id", *FEATURES, PREDICTION_COLUMN, "appended_at")
    )
    return table.read()


def scored_batch_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize ``scored_wines`` by batch: row count, replays, positive rate and incomplete rows."""
    append_stats = (
        with_features(read_table(spark, source, "scored_wines"))
        .groupBy("batch_id", "appended_at")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col(PREDICTION_COLUMN) == "yes").alias("yes_rows"),
            F.count_if(~F.col("complete")).alias("incomplete_rows"),
        )
    )
    batch_stats = append_stats.groupBy("batch_id").agg(
        F.min(F.struct("appended_at", "size", "yes_rows", "incomplete_rows")).alias(
            "earliest"
        ),
        F.count("*").alias("appends"),
        F.sum("size").alias("all_rows"),
    )
    return batch_stats.selectExpr(
        "batch_id",
        "earliest.appended_at AS first_appended_at",
        "appends",
        "earliest.size AS batch_rows",
        "all_rows - earliest.size AS replayed_rows",
        "earliest.yes_rows",
        "earliest.incomplete_rows",
        "earliest.yes_rows / earliest.size AS yes_share",
    )


JOBS = (
    append_scored_batch,
    backfill_topic_probabilities,
    refresh_predictions_table,
    rescore_history,
    repair_replayed_batches,
    scored_batch_summary,
)
