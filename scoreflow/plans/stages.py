"""Individual scoring pipeline stages and maintenance jobs, run on caller-supplied tables and checkpoints.

These are the entry points to schedule in production. An input table may be a catalog name or the
path of a Parquet export; an output table is a catalog name, whose namespace is created if needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scoreflow.features import WINE_FEATURES, FeatureSchema
from scoreflow.models.endpoints import Endpoints
from scoreflow.models.registry import Registry
from scoreflow.operators.repairs import DEFAULT_REPAIRS, Repair
from scoreflow.operators.requests import MAX_REQUEST_ROWS
from scoreflow.sources.http import HttpResponder
from scoreflow.sources.tables import Table, ensure_namespace, open_table
from scoreflow.sources.topics import ReadableTopic, Topic
from scoreflow.streaming.batches import BatchTable
from scoreflow.streaming.compaction import TARGET_FILE_BYTES, compact
from scoreflow.streaming.grading import join_streams
from scoreflow.streaming.publishing import (
    publish_appends,
    publish_batches,
    publish_rows,
    publish_table,
)
from scoreflow.streaming.replay import replay
from scoreflow.streaming.scorers import model_scorer, request_scorer, row_scorer
from scoreflow.streaming.scoring import score_topic
from scoreflow.wine import FEATURES, MODEL_NAME, PREDICTION_COLUMN


def _output_table(spark: SparkSession, name: str) -> Table:
    table = Table(spark, name)
    ensure_namespace(spark, table.namespace)
    return table


def publish_events(
    spark: SparkSession, table: str, topic: Topic, run_time: float | None = None
) -> None:
    """Publish a table of samples to a topic as JSON events with timestamp ``run_time`` (epoch seconds)."""
    samples_table = open_table(spark, table)
    publish_table(
        samples_table,
        topic,
        run_time,
        FeatureSchema.of(samples_table.read().schema).names,
    )


def score_events(
    spark: SparkSession,
    topic: ReadableTopic,
    registry: str,
    table: str,
    checkpoint: str,
    model_name: str = MODEL_NAME,
    model_version: str | None = None,
    max_records: int | None = None,
    endpoint: str | None = None,
    endpoints: str | None = None,
    features_of: str | None = None,
) -> None:
    """Score a topic's new events into a table, using a model version from the ``registry`` table.

    If ``endpoint`` is set, its current version is looked up in the ``endpoints`` table, so deployments
    and rollbacks take effect on the next run. Otherwise ``model_version`` is used, defaulting to the
    latest. Events are decoded with the feature schema of the ``features_of`` table, or the wine schema
    by default. Invalid records go to ``<table>_quarantine``.
    """
    if (endpoint is None) != (endpoints is None) or (
        endpoint is not None and model_version is not None
    ):
        raise ValueError(
            "endpoint and endpoints go together, and not with model_version"
        )
    models = Registry(open_table(spark, registry))
    if endpoint is not None:
        version = Endpoints(open_table(spark, endpoints)).served(endpoint, models)
    else:
        version = (
            models.latest(model_name)
            if model_version is None
            else models.load(model_name, model_version)
        )
    schema = (
        FeatureSchema.of(open_table(spark, features_of).read().schema)
        if features_of
        else WINE_FEATURES
    )
    score_topic(
        topic,
        model_scorer(version, schema=schema),
        _output_table(spark, table),
        checkpoint,
        max_records,
    )


def score_events_remotely(
    spark: SparkSession,
    topic: ReadableTopic,
    url: str,
    table: str,
    checkpoint: str,
    token_file: str | None = None,
    max_rows: int = MAX_REQUEST_ROWS,
    max_records: int | None = None,
) -> None:
    """Score a topic's new events into a table by calling the serving endpoint at ``url``.

    The executors send requests of at most ``max_rows`` rows, authenticated with the bearer token in
    ``token_file``. Invalid records go to ``<table>_quarantine``.
    """
    responder = HttpResponder(url, token_file and Path(token_file).read_text().strip())
    scorer = request_scorer(responder, max_rows, carry=FEATURES)
    score_topic(topic, scorer, _output_table(spark, table), checkpoint, max_records)


def publish_predictions(
    spark: SparkSession,
    table: str,
    topic: Topic,
    checkpoint: str,
    run_time: float | None = None,
    max_files: int | None = None,
    by_batch: bool = False,
) -> None:
    """Publish the rows appended to a scored table since the last run as JSON events.

    The checkpoint tracks files, or batch ids if ``by_batch`` is set. If the table will be compacted,
    use ``by_batch`` from the first run.
    """
    scored_table = open_table(spark, table)
    fields = (*FeatureSchema.of(scored_table.read().schema).names, PREDICTION_COLUMN)
    if by_batch:
        publish_batches(
            BatchTable.existing(Table(spark, table)),
            topic,
            checkpoint,
            run_time,
            fields,
        )
    else:
        publish_appends(scored_table, topic, checkpoint, run_time, fields, max_files)


def score_rows(
    spark: SparkSession,
    rows: str,
    topic: Topic,
    registry: str,
    model_name: str,
    features: Sequence[str],
    table: str,
    checkpoint: str,
) -> None:
    """Stream any table's new rows through a topic and score them, preserving all columns.

    The schema of the ``rows`` table is used for publishing, decoding and the output table. ``features``
    lists the input columns of the latest model version, in order. Records that don't match the
    schema or have a missing or non-finite feature go to ``<table>_quarantine``.
    """
    input_table = open_table(spark, rows)
    model = Registry(open_table(spark, registry)).latest(model_name).model
    scorer = row_scorer(input_table.read().schema, model, features)
    publish_rows(input_table, topic, f"{checkpoint}/publishing")
    score_topic(topic, scorer, _output_table(spark, table), f"{checkpoint}/scoring")


def match_grades(
    spark: SparkSession,
    samples: str,
    grades: str,
    registry: str,
    table: str,
    checkpoint: str,
    model_name: str = MODEL_NAME,
) -> None:
    """Join streams of samples and ground-truth grades, and record whether each prediction was correct.

    The join keys are ``colour`` and ``sample_id``. The ``samples`` table provides the features and
    ``grades`` the string column ``quality``. Either side may arrive first, with no limit on lateness.
    """
    model = Registry(open_table(spark, registry)).latest(model_name).model
    streams = (open_table(spark, name).read_stream() for name in (samples, grades))
    join_streams(*streams, model, _output_table(spark, table), checkpoint)


def replay_quarantine(
    spark: SparkSession,
    registry: str,
    table: str,
    quarantine: str | None = None,
    model_name: str = MODEL_NAME,
    repair: Repair = DEFAULT_REPAIRS,
) -> None:
    """Repair quarantined records and move those that become valid to the output table of ``score_events``.

    They are scored with the latest model version, as a batch with a negative id. ``quarantine`` defaults
    to ``<table>_quarantine``. The default repair decodes double-encoded events and renames
    ``ph`` to ``pH``. Run this while the scoring stream is stopped.
    """
    scored_batches = BatchTable.existing(Table(spark, table))
    quarantined = BatchTable.existing(
        Table(spark, quarantine) if quarantine else scored_batches.table.quarantine
    )
    version = Registry(open_table(spark, registry)).latest(model_name)
    replay(
        quarantined,
        repair,
        model_scorer(
            version, schema=FeatureSchema.of(scored_batches.table.read().schema)
        ),
        scored_batches,
    )


def compact_table(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a scored table's small batches into large files, exposed through the ``<table>_all`` view.

    Returns the superseded partitions. Earlier runs wrote them, so they are left for the table's
    owner to drop once readers use the view and ``publish_predictions`` runs with ``by_batch``.
    """
    return compact(BatchTable.existing(Table(spark, table)), target_file_bytes)


JOBS = (
    publish_events,
    score_events,
    score_events_remotely,
    publish_predictions,
    score_rows,
    match_grades,
    replay_quarantine,
    compact_table,
)
