"""Replay repaired records from quarantine into the scored table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.operators.events import select_accepted, sort_out
from scoreflow.operators.repairs import Repair
from scoreflow.session import cached
from scoreflow.sources.topics import RECORD_COLUMNS, RECORD_ID
from scoreflow.streaming.batches import BatchTable
from scoreflow.streaming.scorers import Scorer

# Replay batch ids count down from -1, so they never collide with streaming batch ids.
IS_RECOVERED = "batch_id < 0"


def _read_recovered_ids(scored_table: BatchTable) -> DataFrame:
    return scored_table.read().where(IS_RECOVERED).select(*RECORD_ID)


def replay(
    quarantine: BatchTable, repair: Repair, scorer: Scorer, scored_table: BatchTable
) -> None:
    """Score the quarantined records that are valid after ``repair`` and remove them from quarantine.

    The records are appended to ``scored_table`` as a single batch, which is the commit point. The
    quarantine is then reconciled with that table, so the next replay completes an interrupted one,
    even with a different repair. Records that remain invalid keep their original bytes. The scoring
    stream must be stopped first.
    """
    pending = (
        quarantine.table.read()
        .select(*RECORD_COLUMNS)
        .join(_read_recovered_ids(scored_table), list(RECORD_ID), "left_anti")
    )
    repaired = pending.withColumn(
        "record_value",
        with_pushdown_barrier(repair(F.col("record_value")).cast("binary")),
    )
    with cached(
        sort_out(scorer.check(repaired), ["features", *scorer.needs]).select("event")
    ) as checked:
        if not select_accepted(checked).isEmpty():
            scored_table.append_checked(
                scorer.score(select_accepted(checked)),
                min({0, *scored_table.batch_sizes()}) - 1,
            )

    quarantined = quarantine.table.read()
    recovered_ids = _read_recovered_ids(scored_table)
    stale_batches = (
        quarantined.join(recovered_ids, list(RECORD_ID), "left_semi")
        .select("batch_id")
        .distinct()
    )
    if batch_ids := [batch_id for (batch_id,) in stale_batches.collect()]:
        quarantine.revise(
            batch_ids, quarantined.join(recovered_ids, list(RECORD_ID), "left_anti")
        )
