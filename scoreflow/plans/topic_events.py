"""Jobs that publish tables to a topic and consume events from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.labels import stable_key
from scoreflow.operators.members import decode_leniently
from scoreflow.operators.messages import decode_rows, encode_rows, key_text, value_text
from scoreflow.sources.tables import read_table, source_table
from scoreflow.sources.topics import RECORD_ID, ReadableTopic, source_topic
from scoreflow.streaming.publishing import publish_appends, publish_table
from scoreflow.streaming.scorers import Scorer
from scoreflow.streaming.scoring import score_topic_to_workspace
from scoreflow.workspace import Workspace

# Trial runs use a fixed timestamp (2025-04-01T00:00:00.250Z) so their output can be compared.
TRIAL_RUN_TIME = 1743465600.25


def _read_topic_as_text(topic: ReadableTopic) -> DataFrame:
    return topic.read().select(
        key_text().alias("event_key"), value_text().alias("event_value")
    )


def publish_test_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: float = TRIAL_RUN_TIME,
) -> DataFrame:
    """Publish the inference samples to the target's ``wine_events`` topic and return its messages."""
    topic = Workspace.open(spark, target).topic("wine_events")
    publish_table(source_table(spark, source, "inference_samples"), topic, run_time)
    return _read_topic_as_text(topic)


def publish_scored_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: float = TRIAL_RUN_TIME,
) -> DataFrame:
    """Stream new rows of ``scored_wines`` to the ``wine_predictions`` topic and return its messages."""
    workspace = Workspace.open(spark, target)
    topic = workspace.topic("wine_predictions")
    table = source_table(spark, source, "scored_wines")
    publish_appends(
        table, topic, workspace.checkpoint("publish_scored_wines"), run_time
    )
    return _read_topic_as_text(topic)


def roundtrip_table_through_topic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "events",
    key: str = "event_id",
) -> DataFrame:
    """Publish any table to a topic as JSON, keyed by a hash of ``key``, then read it back and decode it."""
    df = read_table(spark, source, table)
    topic = Workspace.open(spark, target).topic(table)
    topic.publish(encode_rows(df, stable_key(key)))
    return decode_rows(topic.read(), df.schema)


def decode_topic_events(spark: SparkSession, source: str) -> DataFrame:
    """Decode every topic record, valid or not, into string columns with its key and timestamp."""
    return decode_leniently(source_topic(spark, source).read())


def quarantine_topic_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Route topic records to ``valid_events`` or its quarantine, and return the reason for each rejection.

    The topic is read as a stream, so later runs with the same target process only new records.
    """
    passthrough = Scorer(
        lambda events: events.select("*", "features.*").drop("features"),
        needs=["record_key", "record_ts", "processing_time"],
    )
    table = score_topic_to_workspace(
        Workspace.open(spark, target),
        "valid_events",
        source_topic(spark, source),
        passthrough,
    )
    return table.quarantine.read().select(
        *RECORD_ID,
        F.length("record_value").alias("value_bytes"),
        "reason",
        "feature_name",
    )


JOBS = (
    publish_test_events,
    publish_scored_table,
    roundtrip_table_through_topic,
    decode_topic_events,
    quarantine_topic_records,
)
