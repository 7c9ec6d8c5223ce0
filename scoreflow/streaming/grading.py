"""Join a stream of samples with the stream of their grades, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.numbers import parse_int
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.samples import SAMPLE_KEY, filter_complete_samples
from scoreflow.operators.scoring import with_predictions
from scoreflow.session import session_setting
from scoreflow.sources.tables import Table
from scoreflow.streaming.batches import ROCKSDB_STATE_STORE, drain_in_batches
from scoreflow.streaming.keyed_table import KeyedTable
from scoreflow.wine import GOOD_QUALITY


def join_streams(
    samples_df: DataFrame,
    grades_df: DataFrame,
    model: BoostedTrees,
    table: Table,
    checkpoint: str,
) -> None:
    """Upsert all available input from both streams into ``table``, keyed by ``colour`` and ``sample_id``.

    Each row has the ``probability`` predicted for a complete sample, a ``label`` derived from an integer
    ``quality``, and an ``outcome``: ``unscored`` or ``ungraded`` while either is missing, then ``right``
    or ``wrong``. For duplicate keys within a stream, the maximum value is kept.

    A stream-stream outer join would emit unmatched rows only once the watermark passes. Aggregating the
    union emits them immediately and never expires state, storing two values per key on executor disks.
    """
    scored_df = with_predictions(filter_complete_samples(samples_df), model).select(
        *SAMPLE_KEY, "probability"
    )
    labels_df = grades_df.select(
        *SAMPLE_KEY, (parse_int("quality") >= GOOD_QUALITY).alias("label")
    ).dropna(subset="label")
    outcome = (
        F.when(F.isnull("probability"), "unscored")
        .when(F.isnull("label"), "ungraded")
        .when(F.expr("label = (probability > 0.5)"), "right")
        .otherwise("wrong")
    )
    outcomes_df = (
        scored_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(*SAMPLE_KEY)
        .agg(F.max("probability").alias("probability"), F.max("label").alias("label"))
        .withColumn("outcome", outcome)
    )
    keyed_table = KeyedTable(table, outcomes_df.schema, checkpoint, SAMPLE_KEY)
    with session_setting(table.spark, *ROCKSDB_STATE_STORE):
        drain_in_batches(
            outcomes_df,
            keyed_table.upsert,
            f"match grades into {table.name}",
            checkpoint,
            "update",
        )
