"""Run streams with the available-now trigger and append their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from scoreflow.session import create_local_df, session_setting
from scoreflow.sources import files
from scoreflow.sources.tables import Table, require_same_columns

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SMALL_FILE_COST_BYTES = 128 << 10
# Above this many batch IDs, use a join, since Spark traverses an IN list at every planning step.
_MAX_LISTED_BATCHES = 1_000
# Formats where a partition is just a folder of files. Direct writes would bypass other formats' transaction logs.
_FILE_FORMATS = ("parquet", "orc")
# Hidden folders of a batch table, with one numbered subfolder per merge (compaction) or revision.
_MERGES, _REVISIONS = "_merges", "_revisions"

SIZES_SCHEMA = "batch_id bigint, bytes bigint"

ROCKSDB_STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing parallelism so Spark doesn't launch a task per file or partition just to get its size."""
    return session_setting(
        spark, _LISTING_PARALLELISM_SETTING, str(spark.sparkContext.defaultParallelism)
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """List and read small files with fewer tasks; by default Spark assumes a 4 MB open cost per file."""
    with limit_listing_parallelism(spark), session_setting(
        spark, _FILE_OPEN_COST_SETTING, str(_SMALL_FILE_COST_BYTES)
    ):
        yield


def drain(
    spark: SparkSession, writer: DataStreamWriter, name: str, checkpoint: str
) -> None:
    """Run a named streaming query over all input available since its checkpoint and await termination."""
    writer = (
        writer.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with limit_listing_parallelism(spark):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def drain_in_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    name: str,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process all available input with ``write_batch``, which returns False for an already written batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Spark only updates streaming state when the batch is evaluated, so force that with a no-op write.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    drain(stream.sparkSession, writer, name, checkpoint)


def batch_id_predicate(batch_ids: Collection[int]) -> str:
    """Build a SQL predicate that matches rows in the given batches."""
    return (
        f"batch_id IN ({', '.join(map(str, sorted(batch_ids)))})"
        if batch_ids
        else "false"
    )


def create_batch_sizes_df(spark: SparkSession, sizes: Mapping[int, int]) -> DataFrame:
    """Convert a mapping of batch ID to size in bytes into a DataFrame with ``SIZES_SCHEMA``."""
    return create_local_df(
        spark,
        [{"batch_id": batch_id, "bytes": size} for batch_id, size in sizes.items()],
        SIZES_SCHEMA,
    )


def filter_by_batches(df: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Filter ``df`` to the batches in ``sizes``, keeping the query plan bounded regardless of batch count."""
    if len(sizes) <= _MAX_LISTED_BATCHES:
        return df.where(batch_id_predicate(sizes))
    in_range_df = df.where(F.col("batch_id").between(min(sizes), max(sizes)))
    batches_df = F.broadcast(create_batch_sizes_df(df.sparkSession, sizes))
    return in_range_df.join(
        batches_df, in_range_df["batch_id"] == batches_df["batch_id"], "left_semi"
    )


def _parse_batch_ids(folder_names: Collection[str]) -> set[int]:
    return {
        int(name.removeprefix("batch_id="))
        for name in folder_names
        if name.startswith("batch_id=")
    }


def _has_batches(spark: SparkSession, folder: str) -> bool:
    return bool(
        files.count_entries(spark, folder)
        or files.count_entries(spark, f"{folder}/{_MERGES}")
    )


def _set_partition_locations(table: Table, folder: str) -> None:
    for partition in files.entry_names(table.spark, folder):
        statement = (
            f"ALTER TABLE {table.name} PARTITION ({partition}) SET LOCATION :folder"
        )
        table.spark.sql(statement, {"folder": f"{folder}/{partition}"})


def _register_table(table: Table, schema: StructType) -> bool:
    """Register a batch table in the catalog and return whether its location already contains batches.

    That happens when an earlier application wrote them using an in-memory catalog.
    """
    spark = table.spark
    folder = table.default_location()
    file_format = table.format() if table.format() in _FILE_FORMATS else "parquet"
    ddl = f"CREATE TABLE {table.name} ({schema.toDDL()}) USING {file_format} PARTITIONED BY (batch_id)"
    if not _has_batches(spark, folder):
        spark.sql(ddl)
        return False
    spark.sql(f"{ddl} LOCATION :folder", {"folder": folder})
    spark.catalog.recoverPartitions(table.name)
    for revision_index in range(files.count_entries(spark, f"{folder}/{_REVISIONS}")):
        _set_partition_locations(table, f"{folder}/{_REVISIONS}/{revision_index}")
    return True


def _require_file_format(table: Table) -> None:
    if table.format() not in _FILE_FORMATS:
        raise ValueError(
            f"a stream can fill {table.name} only if its format is one of {_FILE_FORMATS}"
        )


def _require_resumable(table: Table, schema: StructType, checkpoint: str) -> None:
    require_same_columns(table.read().schema, schema, table.name)
    table.require_partitioned_by("batch_id")
    _require_file_format(table)
    spark = table.spark
    if _has_batches(spark, table.location()) and not files.count_entries(
        spark, checkpoint
    ):
        raise ValueError(
            f"{table.name} was filled from another checkpoint than {checkpoint}; a new stream"
            " would count its batches from 0 again, and they would be taken for replays"
        )


@dataclass(frozen=True)
class BatchTable:
    """A sink table for a single stream, partitioned by ``batch_id``.

    After a crash, Spark replays the last batch with the same rows and ID. Appending it again would
    create duplicates, and overwriting its partition would make downstream streams reprocess the rows.
    Partitions are therefore committed atomically and are immutable. Merges (compactions) and revisions
    write new files to hidden folders. ``written`` holds the batch IDs appended by this instance.
    """

    table: Table
    location: str
    file_format: str
    written: set[int] = field(default_factory=set, compare=False)

    @classmethod
    def open(cls, table: Table, schema: StructType, checkpoint: str) -> BatchTable:
        """Create the table for ``schema``, or validate that the stream can resume writing to it."""
        schema = StructType([*schema, StructField("batch_id", LongType())]).toNullable()
        if table.exists() or _register_table(table, schema):
            _require_resumable(table, schema, checkpoint)
        return cls(table, table.location(), table.format())

    @classmethod
    def existing(cls, table: Table) -> BatchTable:
        """Open an existing batch table, recovering any partitions missing from the catalog."""
        if not table.exists():
            raise LookupError(f"the catalog has no table {table.name}")
        table.require_partitioned_by("batch_id")
        _require_file_format(table)
        table.spark.catalog.recoverPartitions(table.name)
        return cls(table, table.location(), table.format())

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a micro-batch, even if empty; return False if it was already written."""
        spark = self.table.spark
        if (
            self._merge_count()
            and not self._merged_batches()
            .where(batch_id_predicate([batch_id]))
            .isEmpty()
        ):
            return False
        is_new_batch = files.add_folder_once(
            spark,
            f"{self.location}/batch_id={batch_id}",
            df.write.format(self.file_format).save,
        )
        spark.sql(
            f"ALTER TABLE {self.table.name} ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})"
        )
        if is_new_batch:
            self.written.add(batch_id)
        return is_new_batch

    def append_checked(self, df: DataFrame, batch_id: int) -> bool:
        """Validate the schema, then :meth:`append`; for rows that don't come from the table's own stream."""
        require_same_columns(
            self.table.read().drop("batch_id").schema, df.schema, self.table.name
        )
        return self.append(df, batch_id)

    def append_many(self, df: DataFrame) -> None:
        """Append multiple batches in one job, skipping any ``batch_id`` already in the table."""
        spark = self.table.spark
        require_same_columns(self.table.read().schema, df.schema, self.table.name)
        if self._merge_count():
            df = df.join(self._merged_batches(), "batch_id", "left_anti")
        write = (
            df.hint("rebalance", "batch_id")
            .write.format(self.file_format)
            .partitionBy("batch_id")
            .save
        )
        # Write cost depends on file count rather than data size, so stop AQE from coalescing small partitions.
        with session_setting(spark, _COALESCE_PARTITIONS_SETTING, "false"):
            self.written.update(
                _parse_batch_ids(files.add_subfolders_once(spark, self.location, write))
            )
        spark.catalog.recoverPartitions(self.table.name)

    def drop_own(self, batch_ids: Collection[int]) -> None:
        """Drop the given superseded batches, skipping any that this instance didn't append."""
        if owned_batch_ids := self.written.intersection(batch_ids):
            partition_specs = ", ".join(
                f"PARTITION (batch_id = {batch_id})" for batch_id in owned_batch_ids
            )
            self.table.spark.sql(
                f"ALTER TABLE {self.table.name} DROP IF EXISTS {partition_specs}"
            )
            self.written.difference_update(owned_batch_ids)

    def revise(self, batch_ids: Collection[int], df: DataFrame) -> None:
        """Point the given partitions at a new revision written from ``df``; old files remain, unreferenced."""
        spark = self.table.spark
        revisions_path = f"{self.location}/{_REVISIONS}"
        df = df.where(batch_id_predicate(batch_ids)).hint("rebalance", "batch_id")

        def write_revision(folder: str) -> None:
            df.write.save(folder, self.file_format, partitionBy="batch_id")
            for batch_id in batch_ids:
                files.make_folder(spark, f"{folder}/batch_id={batch_id}")

        new_revision_path = (
            f"{revisions_path}/{files.count_entries(spark, revisions_path)}"
        )
        files.add_folder_once(spark, new_revision_path, write_revision)
        _set_partition_locations(self.table, new_revision_path)

    def add_merge(self, sizes: Mapping[int, int], df: DataFrame) -> None:
        """Atomically commit ``df`` as the compacted data for the batches in ``sizes``, with their manifest."""

        def write_merge(folder: str) -> None:
            df.write.save(f"{folder}/rows", self.file_format)
            create_batch_sizes_df(self.table.spark, sizes).coalesce(1).write.parquet(
                f"{folder}/batches"
            )

        files.add_folder_once(
            self.table.spark,
            f"{self.location}/{_MERGES}/{self._merge_count()}",
            write_merge,
        )

    def partition_sizes(self) -> dict[int, int]:
        """Return the size in bytes of each batch with its own partition folder, using only file metadata."""
        batch_id = F.regexp_extract("path", r"/batch_id=(-?\d+)/[^/]+$", 1).cast(
            "bigint"
        )
        with many_small_files(self.table.spark):
            files_df = self.table.spark.read.load(
                self.location, "binaryFile", recursiveFileLookup=True
            )
            return dict(files_df.groupBy(batch_id).agg(F.sum("length")).collect())

    def merged_sizes(self) -> dict[int, int]:
        """Return the original size in bytes of each compacted batch."""
        return dict(self._merged_batches().collect()) if self._merge_count() else {}

    def batch_sizes(self) -> dict[int, int]:
        """Return the size in bytes of every batch, compacted or not."""
        return self.merged_sizes() | self.partition_sizes()

    def read(self) -> DataFrame:
        """Read every row once, using the compacted files for batches that have been compacted."""
        return self.table.spark.sql(self._all_rows())

    def show_all(self) -> None:
        """Create or replace the view ``<table>_all`` over the rows of :meth:`read` and any future batches."""
        self.table.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table.sibling('all').name} AS {self._all_rows()}"
        )

    def _merge_count(self) -> int:
        return files.count_entries(self.table.spark, f"{self.location}/{_MERGES}")

    def _merge_folders(self) -> str:
        """Return a glob matching only the merge folders committed so far."""
        return f"{self.location}/{_MERGES}/{{{','.join(map(str, range(self._merge_count())))}}}"

    def _merged_batches(self) -> DataFrame:
        return self.table.spark.read.schema(SIZES_SCHEMA).parquet(
            f"{self._merge_folders()}/batches"
        )

    def _all_rows(self) -> str:
        partitions_query = f"SELECT * FROM {self.table.name}"
        if not self._merge_count():
            return partitions_query
        existing_batch_ids = _parse_batch_ids(
            files.entry_names(self.table.spark, self.location)
        )
        merged_predicate = batch_id_predicate(
            existing_batch_ids.intersection(self.merged_sizes())
        )
        merges_query = (
            f"SELECT * FROM {self.file_format}.`{self._merge_folders()}/rows`"
        )
        return f"{partitions_query} WHERE NOT ({merged_predicate}) UNION ALL {merges_query}"
