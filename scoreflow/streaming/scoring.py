"""Stream records from a topic into a scored table, quarantining invalid ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.operators.events import (
    select_accepted,
    event_or_rejection,
    select_rejected,
    sort_out,
)
from scoreflow.session import cached, session_setting
from scoreflow.sources import files
from scoreflow.sources.tables import Table
from scoreflow.sources.topics import ReadableTopic, FileBackedTopic, max_batch_records
from scoreflow.streaming.batches import (
    ROCKSDB_STATE_STORE,
    BatchTable,
    drain_in_batches,
)
from scoreflow.streaming.offset_ranges import OffsetRanges
from scoreflow.streaming.scorers import Scorer
from scoreflow.workspace import Workspace


def score_topic(
    topic: ReadableTopic,
    scorer: Scorer,
    table: Table,
    checkpoint: str,
    max_records: int | None = None,
    drop_redeliveries: bool = False,
    after_batch: Callable[[int], None] | None = None,
) -> None:
    """Score all unread records from the topic into ``table``, then stop.

    Each valid event produces one row, tagged with its ``batch_id``. Invalid records are written
    unchanged to ``<table>_quarantine``. Writes to both tables are exactly-once, even if the job
    fails or is stopped. If scoring fails, nothing from that batch is written.

    ``max_records`` limits the micro-batch size; when set, a new stream on a file-backed topic is
    batched by offset range instead of by file. With ``drop_redeliveries``, valid events with a
    non-null key are deduplicated by key and value. ``after_batch`` is called with each batch id after
    the write and before the checkpoint commit, so it has at-least-once semantics.
    """
    spark = table.spark
    query_name = f"score into {table.name}"
    keep = ["features", *scorer.needs]
    ranges = OffsetRanges(spark, checkpoint)
    supports_ranges = isinstance(topic, FileBackedTopic) and not drop_redeliveries
    if ranges.in_use() and not supports_ranges:
        raise ValueError(
            f"{checkpoint} belongs to a stream without state on a stored topic"
        )
    is_new_stream = not files.count_entries(spark, checkpoint)
    use_ranges = ranges.in_use() or (
        supports_ranges and is_new_stream and max_records is not None
    )

    def classify_records(records: DataFrame) -> DataFrame:
        return (_deduplicate_events if drop_redeliveries else sort_out)(
            scorer.check(records), keep
        )

    records = classify_records(
        topic.scan() if use_ranges else topic.read_stream(max_records)
    )
    scored_table = BatchTable.open(
        table, scorer.score(select_accepted(records)).schema, checkpoint
    )
    quarantine = BatchTable.open(
        table.quarantine, select_rejected(records).schema, checkpoint
    )

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        with cached(batch):
            written = scored_table.append(
                scorer.score(select_accepted(batch)), batch_id
            )
            written |= quarantine.append(select_rejected(batch), batch_id)
        if after_batch is not None:
            after_batch(batch_id)
        return written

    if use_ranges:
        batch_size = max_records or max_batch_records(spark)
        ranges.drain(
            topic.scan(),
            batch_size,
            lambda batch, batch_id: write_batch(classify_records(batch), batch_id),
            query_name,
        )
        return
    with (
        session_setting(spark, *ROCKSDB_STATE_STORE)
        if drop_redeliveries
        else nullcontext()
    ):
        drain_in_batches(records, write_batch, query_name, checkpoint)


def score_topic_to_workspace(
    workspace: Workspace, name: str, topic: ReadableTopic, scorer: Scorer, **options
) -> Table:
    """Score ``topic`` into the workspace table ``name``, using a checkpoint of the same name."""
    table = workspace.table(name)
    score_topic(topic, scorer, table, workspace.checkpoint(name), **options)
    return table


def _deduplicate_events(checked: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Classify records as accepted or rejected, deduplicating valid events by key and value.

    Redeliveries can arrive arbitrarily late, so there is no watermark. The state store holds one
    SHA-256 digest per distinct event on executor disk. Invalid and null-key records bypass it.
    """
    can_deduplicate = F.expr("valid AND record_key IS NOT NULL")
    dedup_key = F.expr(
        "unhex(sha2(concat(unhex(sha2(record_key, 256)), record_value), 256)) AS identity"
    )
    events = checked.where(can_deduplicate).select(*event_or_rejection(keep), dedup_key)
    # Streaming dropDuplicates does no map-side deduplication. Without this pre-filter, which reads only
    # the digests, all copies of a heavily duplicated event would be shuffled to a single task.
    is_first = F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()
    deduplicated = (
        events.where(is_first("identity")).dropDuplicates(["identity"]).drop("identity")
    )
    return deduplicated.unionByName(sort_out(checked.where(~can_deduplicate), keep))


def _is_first_in_batch(values: pa.Array) -> pa.Array:
    is_first = np.zeros(len(values), bool)
    is_first[
        np.unique(values.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    ] = True
    return pa.array(is_first)
