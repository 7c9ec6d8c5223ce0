"""Streaming jobs that score incoming events from a topic.

Each job processes all available records into its own target table and quarantine table, and returns
the output table. Rerunning with the same target processes only new records.
``topic`` may be any topic and defaults to the source's retained ``source_topic``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.models.endpoints import Endpoints
from scoreflow.models.registry import Registry, UnknownModel
from scoreflow.operators.messages import key_text, value_text
from scoreflow.operators.repairs import DEFAULT_REPAIRS, Repair
from scoreflow.operators.requests import MAX_REQUEST_ROWS
from scoreflow.operators.responders import Responder, model_responder
from scoreflow.operators.samples import union_by_name
from scoreflow.operators.scoring import BatchFunction
from scoreflow.session import create_local_df
from scoreflow.sources.tables import Table
from scoreflow.sources.topics import (
    RECORD_ID,
    ReadableTopic,
    max_batch_records,
    source_topic,
)
from scoreflow.streaming.batches import BatchTable
from scoreflow.streaming.replay import IS_RECOVERED, replay
from scoreflow.streaming.scorers import function_scorer, model_scorer, request_scorer
from scoreflow.streaming.scoring import score_topic_to_workspace
from scoreflow.wine import ENDPOINT_NAME, MODEL_NAME, PREDICTION_COLUMN
from scoreflow.workspace import Workspace

_BACKLOG_BATCHES = 4
_SERVED_SCHEMA = (
    "partition_no int, record_offset bigint, model_name string, model_version int,"
    f" probability double, {PREDICTION_COLUMN} string"
)

_log = logging.getLogger(__name__)


def score_topic_to_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
    max_records: int | None = None,
) -> DataFrame:
    """Score the topic's events into ``scored_events`` with the latest model. This is the main job."""
    scorer = model_scorer(Registry.of(spark, source, target).latest(model_name))
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    return score_topic_to_workspace(
        workspace, "scored_events", topic, scorer, max_records=max_records
    ).read()


def score_with_served_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    endpoint: str = ENDPOINT_NAME,
) -> DataFrame:
    """Score new events into ``served_predictions`` with the endpoint's current model version.

    After a deployment or rollback, the next run applies the newly served version to new records only.
    Each row records its model version; the table also stores its features and ``batch_id``. If the
    endpoint is missing or points to no registered version, an error is logged and no records are consumed.
    """
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    endpoints = Endpoints.in_workspace(workspace, source)
    table = workspace.table("served_predictions")
    empty_df = create_local_df(spark, [], _SERVED_SCHEMA)
    try:
        version = endpoints.served(endpoint, Registry.of(spark, source, target))
    except UnknownModel as exc:
        _log.error(
            "the endpoint %r can't serve, so no record is read: %s", endpoint, exc
        )
        return table.read().select(empty_df.columns) if table.exists() else empty_df
    scorer = model_scorer(version, explain=True)
    named_scorer = replace(
        scorer,
        score=lambda events: scorer.score(events).withColumn(
            "model_name", F.lit(version.name)
        ),
    )
    return (
        score_topic_to_workspace(workspace, "served_predictions", topic, named_scorer)
        .read()
        .select(empty_df.columns)
    )


def score_backlog_in_bounded_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
    max_records: int | None = None,
) -> DataFrame:
    """Score the topic backlog into ``scored_backlog``, with at most ``max_records`` per micro-batch.

    The default batch size is a quarter of the backlog, capped by the cluster's capacity.
    Each batch reads its own offset ranges, so the topic is neither sorted nor copied.
    """
    scorer = model_scorer(
        Registry.of(spark, source, target).latest(model_name), carry=()
    )
    workspace = Workspace.open(spark, target)
    topic = source_topic(spark, source)
    if max_records is None:
        max_records = max_batch_records(
            spark, at_most=topic.scan().count() / _BACKLOG_BATCHES
        )
    return score_topic_to_workspace(
        workspace, "scored_backlog", topic, scorer, max_records=max_records
    ).read()


def stream_score_through_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    responder: Responder | None = None,
    max_rows: int = MAX_REQUEST_ROWS,
) -> DataFrame:
    """Score events into ``requested_predictions`` using JSON requests of at most ``max_rows`` rows.

    ``responder`` runs on the executors and maps a request body to a response body. The default
    uses the latest wine model.
    """
    responder = responder or model_responder(
        Registry.of(spark, source, target).latest(MODEL_NAME).model
    )
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    scorer = request_scorer(responder, max_rows)
    return (
        score_topic_to_workspace(workspace, "requested_predictions", topic, scorer)
        .read()
        .drop("batch_id")
    )


def rule_of_thumb(features: pd.DataFrame) -> pd.DataFrame:
    """Compute a linear baseline score: high alcohol and low volatile acidity tend to mean high quality."""
    score = (
        0.8 * features.alcohol
        - 3 * features.volatile_acidity
        + 0.5 * features.is_red
        - 8.5005
    )
    return score.to_frame("score")


def stream_score_user_function(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    function: BatchFunction = rule_of_thumb,
    schema: str = "score double",
    is_good: str = "score > 0",
) -> DataFrame:
    """Score events into ``function_scores`` with a user-defined function instead of a model.

    ``function`` receives batches of the 12 numeric features and returns one row matching ``schema``
    per input row. The prediction is ``yes`` where the SQL predicate ``is_good`` is true.
    """
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    scorer = function_scorer(function, schema, F.expr(is_good))
    return (
        score_topic_to_workspace(workspace, "function_scores", topic, scorer)
        .read()
        .drop("batch_id")
    )


def stream_drop_redeliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Deduplicate and score events into ``distinct_events``, no matter how late duplicates arrive."""
    latest_version = Registry.of(spark, source, target).latest(model_name)
    scorer = model_scorer(latest_version, carry=("record_key", "record_value"))
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    table = score_topic_to_workspace(
        workspace, "distinct_events", topic, scorer, drop_redeliveries=True
    )
    return table.read().select(
        key_text().alias("event_key"),
        value_text().alias("event_value"),
        PREDICTION_COLUMN,
    )


def replay_quarantined_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
    repair: Repair = DEFAULT_REPAIRS,
) -> DataFrame:
    """Score new events into ``repaired_events``, then replay quarantined events that ``repair`` makes valid.

    The default repair decodes double-encoded events and renames ``ph`` to ``pH``. Returns every record
    with its ``outcome``: ``scored`` on the first attempt, ``recovered``, or still ``quarantined``.
    """
    scorer = model_scorer(
        Registry.of(spark, source, target).latest(model_name), explain=True
    )
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    table = score_topic_to_workspace(workspace, "repaired_events", topic, scorer)
    scored_table = BatchTable.existing(table)
    replay(BatchTable.existing(table.quarantine), repair, scorer, scored_table)
    outcome = F.expr(f"if({IS_RECOVERED}, 'recovered', 'scored') AS outcome")
    quarantined = table.quarantine.read().select(
        *RECORD_ID, F.lit("quarantined").alias("outcome")
    )
    return (
        scored_table.read()
        .select(*RECORD_ID, outcome, "probability", PREDICTION_COLUMN)
        .unionByName(quarantined, allowMissingColumns=True)
    )


def reconcile(records: DataFrame, table: Table) -> DataFrame:
    """Check that each topic record appears exactly once across a scored table and its quarantine.

    Returns one row per topic partition. ``unaccounted`` counts missing or duplicated records, and
    stored rows that are not in the topic.
    """
    tagged_records = union_by_name(
        {
            "topic": records.select(*RECORD_ID),
            "scored": table.read().select(*RECORD_ID, PREDICTION_COLUMN),
            "quarantined": table.quarantine.read().select(*RECORD_ID),
        },
        "place",
    )
    record_counts = tagged_records.groupBy(*RECORD_ID).agg(
        *(
            F.count_if(F.col("place") == name).alias(name)
            for name in ("topic", "scored", "quarantined")
        ),
        F.count_if(F.col(PREDICTION_COLUMN) == "yes").alias("yes"),
    )
    topic_offset = F.when(F.col("topic") > 0, F.col("record_offset"))
    return record_counts.groupBy("partition_no").agg(
        F.sum("topic").alias("record_count"),
        F.min(topic_offset).alias("first_offset"),
        (F.max(topic_offset) + 1).alias("next_offset"),
        F.sum("scored").alias("scored_rows"),
        F.sum("quarantined").alias("quarantined_rows"),
        F.sum("yes").alias("yes_rows"),
        F.expr("count_if(scored + quarantined != topic)").alias("unaccounted"),
    )


def reconcile_topic_partitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Bring ``scored_events`` up to date, then check for missing or duplicated records."""
    workspace = Workspace.open(spark, target)
    topic = topic or source_topic(spark, source)
    score_topic_to_table(spark, source, workspace.namespace, topic, model_name)
    return reconcile(topic.read(), workspace.table("scored_events"))


JOBS = (
    score_topic_to_table,
    score_with_served_model,
    score_backlog_in_bounded_batches,
    stream_score_through_requests,
    stream_score_user_function,
    stream_drop_redeliveries,
    replay_quarantined_events,
    reconcile_topic_partitions,
)
