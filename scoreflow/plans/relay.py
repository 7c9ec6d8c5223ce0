"""Topic-to-topic scoring through an intermediate table, with every prediction traceable to its source record."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreflow.models.registry import ModelVersion, Registry
from scoreflow.operators.messages import decode_rows, key_text
from scoreflow.operators.scoring import with_predictions
from scoreflow.sources.topics import RECORD_ID, ReadableTopic, Topic, source_topic
from scoreflow.streaming.publishing import publish_appends
from scoreflow.streaming.scorers import Scorer
from scoreflow.streaming.scoring import score_topic_to_workspace
from scoreflow.wine import MODEL_NAME, PREDICTION_COLUMN
from scoreflow.workspace import Workspace

_TABLE = "traced_predictions"
_FIELDS = {
    "partition_no": "int",
    "record_offset": "bigint",
    "source_key": "string",
    PREDICTION_COLUMN: "string",
}


@dataclass(frozen=True)
class Relay:
    """Two streaming queries chained through the ``traced_predictions`` table, each with its own checkpoint.

    Either query can fail and restart at any point, in any order, without losing or duplicating predictions.
    Kafka itself may still redeliver a message; consumers can deduplicate on source partition and offset.
    """

    workspace: Workspace
    events: ReadableTopic
    predictions: Topic

    def score(
        self,
        version: ModelVersion,
        max_records: int | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> None:
        """Run the first stage: score new events into the table and quarantine invalid records."""

        def score_with_lineage(events: DataFrame) -> DataFrame:
            scored_df = with_predictions(events, version.model)
            return scored_df.select(
                *RECORD_ID, key_text().alias("source_key"), PREDICTION_COLUMN
            )

        scorer = Scorer(score_with_lineage, needs=["record_key"])
        score_topic_to_workspace(
            self.workspace,
            _TABLE,
            self.events,
            scorer,
            max_records=max_records,
            after_batch=after_batch,
        )

    def publish(self) -> None:
        """Run the second stage: publish the rows appended to the table since the last run."""
        checkpoint = self.workspace.checkpoint(f"publish_{_TABLE}")
        publish_appends(
            self.workspace.table(_TABLE),
            self.predictions,
            checkpoint,
            fields=list(_FIELDS),
        )

    def published(self) -> DataFrame:
        """Read and decode all predictions from the output topic."""
        schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
        return decode_rows(self.predictions.read(), schema).drop("event_key")


def relay_predictions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topic: ReadableTopic | None = None,
    prediction_topic: Topic | None = None,
    model_name: str = MODEL_NAME,
    max_records: int | None = None,
) -> DataFrame:
    """Score new events, publish each prediction with its lineage, and return all published predictions."""
    workspace = Workspace.open(spark, target)
    input_topic = topic or source_topic(spark, source)
    relay = Relay(workspace, input_topic, prediction_topic or workspace.topic(_TABLE))
    relay.score(Registry.of(spark, source, target).latest(model_name), max_records)
    relay.publish()
    return relay.published()


JOBS = (relay_predictions,)
