"""Streaming jobs that upsert each micro-batch into a keyed target table.

Each job processes all available data, returns the table, and resumes from its checkpoint when
rerun with the same target. Results are independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.numbers import finite_or_null
from scoreflow.functions.times import utc_hour
from scoreflow.models.registry import Registry
from scoreflow.operators.events import check_events
from scoreflow.operators.messages import key_text
from scoreflow.operators.runs import best_run, get_latest_metrics
from scoreflow.operators.scoring import with_predictions
from scoreflow.session import cached, session_setting
from scoreflow.sources.tables import read_table, source_table
from scoreflow.sources.topics import RECORD_ID, ReadableTopic, source_topic
from scoreflow.streaming.batches import drain_in_batches
from scoreflow.streaming.keyed_table import KeyedTable
from scoreflow.wine import MODEL_NAME, PREDICTION_COLUMN
from scoreflow.workspace import Workspace

# Every state partition writes a file per micro-batch. Hourly counts are partially aggregated before
# the shuffle, so a few partitions are enough regardless of topic size.
_HOUR_STATE_PARTITIONS = 8


def stream_latest_prediction_per_key(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
    max_records: int | None = None,
) -> DataFrame:
    """Upsert the prediction for each key's latest valid event into ``latest_predictions``.

    A tombstone (a record with a null value) deletes its key. Out-of-order records never overwrite
    a newer record or restore a deleted key.
    """
    model = Registry.of(spark, source, target).latest(model_name).model
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    keyed_records = topic.read_stream(max_records).where("record_key IS NOT NULL")
    changes = with_predictions(
        check_events(keyed_records).where("valid OR record_value IS NULL"), model
    )
    changes = changes.select(
        key_text().alias("event_key"), *RECORD_ID, "record_ts", PREDICTION_COLUMN
    )

    table = workspace.table("latest_predictions")
    checkpoint = workspace.checkpoint("latest_predictions")
    sink = KeyedTable(
        table,
        changes.schema,
        checkpoint,
        "event_key",
        ["record_ts", *RECORD_ID],
        f"{PREDICTION_COLUMN} IS NULL",
    )
    drain_in_batches(changes, sink.upsert, f"upsert into {table.name}", checkpoint)
    return table.read()


def stream_hourly_predictions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
    max_records: int | None = None,
) -> DataFrame:
    """Maintain counts of positive, negative and invalid events per UTC hour in ``hourly_predictions``.

    There is no watermark: late records count towards their own hour, and state is one row per hour.
    """
    model = Registry.of(spark, source, target).latest(model_name).model
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    hourly_stats = (
        with_predictions(check_events(topic.read_stream(max_records)), model)
        .groupBy(utc_hour("record_ts").alias("hour_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("prediction").alias("yes_count"),
            F.count_if(~F.col("prediction")).alias("no_count"),
            F.count_if(F.col("prediction").isNull()).alias("invalid_count"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    table = workspace.table("hourly_predictions")
    checkpoint = workspace.checkpoint("hourly_predictions")
    sink = KeyedTable(table, hourly_stats.schema, checkpoint, "hour_start")
    with session_setting(
        spark, "spark.sql.shuffle.partitions", str(_HOUR_STATE_PARTITIONS)
    ):
        drain_in_batches(
            hourly_stats, sink.upsert, f"upsert into {table.name}", checkpoint, "update"
        )
    return table.read()


def _best_run_per_experiment(run_metrics: DataFrame) -> DataFrame:
    candidates = run_metrics.withColumn("test_auc", finite_or_null("metric_value"))
    best_runs = candidates.groupBy("experiment_id").agg(
        F.count("test_auc").alias("competing_runs"),
        best_run("run_id", "test_auc").alias("best"),
    )
    return best_runs.selectExpr(
        "experiment_id", "competing_runs", "best.run_id AS best_run_id", "best.test_auc"
    )


def stream_best_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream ``metric_log`` and maintain each experiment's best run by test AUC in ``best_runs``.

    A run's AUC is its latest logged value and can decrease, so ``run_test_aucs`` stores it for every
    run. The best run is recomputed from that table for each experiment affected by a micro-batch.
    """
    workspace = Workspace.open(spark, target)
    runs = read_table(spark, source, "experiment_runs").select(
        "run_id", "experiment_id", "start_time"
    )
    metric_log = source_table(spark, source, "metric_log").read_stream(max_files)
    auc_entries = metric_log.where("metric_name = 'test_auc'")

    def get_run_changes(batch_df: DataFrame) -> DataFrame:
        return get_latest_metrics(batch_df).drop("metric_name").join(runs, "run_id")

    checkpoint = workspace.checkpoint("best_runs")
    run_aucs_sink = KeyedTable(
        workspace.table("run_test_aucs"),
        get_run_changes(auc_entries).schema,
        checkpoint,
        key="run_id",
        version=["logged_at", "entry_id"],
    )
    best_runs_sink = KeyedTable(
        workspace.table("best_runs"),
        _best_run_per_experiment(run_aucs_sink.table.read()).schema,
        checkpoint,
        key="experiment_id",
        deleted="competing_runs = 0",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with cached(get_run_changes(batch_df)) as changes:
            run_aucs_sink.upsert(changes, batch_id)
            affected_experiments = changes.select("experiment_id").distinct()
            return best_runs_sink.upsert(
                _best_run_per_experiment(run_aucs_sink.rows_of(affected_experiments)),
                batch_id,
            )

    with cached(runs):
        drain_in_batches(
            auc_entries,
            write_batch,
            f"upsert into {best_runs_sink.table.name}",
            checkpoint,
        )
    return best_runs_sink.table.read()


JOBS = (stream_latest_prediction_per_key, stream_hourly_predictions, stream_best_run)
