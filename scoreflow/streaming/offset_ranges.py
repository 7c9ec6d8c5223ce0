"""Drain a file-backed topic in micro-batches bounded by record count, regardless of file size.

A file stream can't split a file across batches. Instead, the stream reads offset ranges, one small
file per micro-batch, and each batch loads its records from the topic with a pushed-down filter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators.ordering import with_row_number
from scoreflow.session import reliable_checkpoint
from scoreflow.sources import files
from scoreflow.sources.tables import file_stream_reader
from scoreflow.streaming.batches import drain_in_batches

_RANGE_SCHEMA = (
    "partition_no int, first_offset bigint, last_offset bigint, records bigint"
)


def _filter_by_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the records within a batch's offset ranges. Assumes at most one range per topic partition."""
    min_offset, max_offset = ranges.agg(
        F.min("first_offset"), F.max("last_offset")
    ).first()
    candidates = records.where(
        F.col("record_offset").between(min_offset, max_offset)
    ).join(F.broadcast(ranges), "partition_no")
    return candidates.where(
        "record_offset BETWEEN first_offset AND last_offset"
    ).select(records.columns)


@dataclass(frozen=True)
class OffsetRanges:
    """The offset ranges assigned to a stream, stored under its ``checkpoint`` directory."""

    spark: SparkSession
    checkpoint: str

    @property
    def _folder(self) -> str:
        return f"{self.checkpoint}/ranges"

    def in_use(self) -> bool:
        return files.exists(self.spark, self._folder)

    def drain(
        self,
        records: DataFrame,
        max_records: int,
        write_batch: Callable[[DataFrame, int], bool],
        query_name: str,
    ) -> None:
        """Pass the unread ``records`` to ``write_batch`` in offset order, ``max_records`` at a time.

        Each batch is written and checkpointed before the next batch's ranges are added, so batch
        order doesn't depend on file modification times.
        """
        if max_records < 1:
            raise ValueError("a micro-batch must be allowed at least one record")
        files.make_folder(self.spark, self._folder)
        stream = self._load(file_stream_reader(self.spark, max_files=1))

        def process_ranges(ranges: DataFrame, batch_id: int) -> bool:
            return write_batch(_filter_by_ranges(records, ranges), batch_id)

        drain_pending = partial(
            drain_in_batches, stream, process_ranges, query_name, self.checkpoint
        )
        if assigned_batch_count := files.count_entries(self.spark, self._folder):
            drain_pending()
        plan = self._plan(records, max_records)
        for step in range(plan.select("step").distinct().count()):
            ranges = plan.where(F.col("step") == step).drop("step").coalesce(1)
            files.add_folder_once(
                self.spark,
                f"{self._folder}/{assigned_batch_count + step}",
                ranges.write.parquet,
            )
            drain_pending()

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(_RANGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
        )

    def _plan(self, records: DataFrame, max_records: int) -> DataFrame:
        """Split unread records into per-batch ranges, reading and sorting only partitions and offsets."""
        record_ids = records.select("partition_no", "record_offset")
        if files.count_entries(self.spark, self._folder):
            record_ids = self._unread(record_ids)
        numbered = with_row_number(
            record_ids, ["record_offset", "partition_no"], "place"
        )
        grouped = numbered.groupBy(
            F.expr(f"(place - 1) div {max_records}").alias("step"), "partition_no"
        )
        bounds = F.min("record_offset").alias("first_offset"), F.max(
            "record_offset"
        ).alias("last_offset")
        return reliable_checkpoint(grouped.agg(*bounds, F.count("*").alias("records")))

    def _unread(self, record_ids: DataFrame) -> DataFrame:
        """Return the ids after each partition's last assigned offset. Raise on late records at or below it."""
        assigned = self._load(self.spark.read).groupBy("partition_no")
        assigned = assigned.agg(
            F.max("last_offset").alias("last_taken"), F.sum("records").alias("taken")
        )
        joined = record_ids.join(F.broadcast(assigned), "partition_no", "left")
        current_counts = (
            joined.where("record_offset <= last_taken")
            .groupBy("partition_no", "last_taken", "taken")
            .count()
        )
        if late_partition := current_counts.where("count > taken").first():
            raise ValueError(
                f"partition {late_partition.partition_no} has gained records up to offset {late_partition.last_taken},"
                " which the stream has passed; the offsets of a topic must rise"
            )
        return joined.where("last_taken IS NULL OR record_offset > last_taken").select(
            record_ids.columns
        )
