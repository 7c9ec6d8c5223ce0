"""Read-write catalog tables and read-only Parquet exports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scoreflow.session import session_setting
from scoreflow.sources import files

_CATALOG_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", re.ASCII)

_BATCH_BYTES_PER_CORE = 64 << 20


class SchemaMismatch(ValueError):
    """Raised when a schema doesn't match what a table or model expects."""


def _validate_name(name: str) -> str:
    if not _CATALOG_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a catalog name such as cellar or cellar.white_wine"
        )
    return name


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the namespace if it doesn't exist, at ``location`` or the catalog's default location."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {_validate_name(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def namespace_location(spark: SparkSession, name: str) -> str:
    """Return the namespace's storage location."""
    details = dict(spark.sql(f"DESCRIBE NAMESPACE {_validate_name(name)}").collect())
    return details["Location"].rstrip("/")


def require_same_columns(
    expected: StructType, actual: StructType, target_name: str
) -> None:
    """Raise ``SchemaMismatch`` on missing columns, extra columns or type mismatches, ignoring order."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is extra" for name in actual_types if name not in expected_types
    ]
    errors += [
        f"{name} is {actual_types[name]} instead of {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"rows don't fit {target_name}: {'; '.join(errors)}")


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, sized for one task per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes all files, regardless of age, in bounded micro-batches.

    Each micro-batch is limited to ``max_files`` files or, by default, to :func:`max_batch_bytes`.
    This avoids caching an entire backlog and limits how much is reprocessed after a failure.
    """
    # By default, the file source skips files more than a week older than the latest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_batch_bytes(spark))


@dataclass(frozen=True)
class Table:
    """A table in the session catalog."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        _validate_name(self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").collect()[0][
                0
            ]
        )

    def location(self) -> str:
        return self._details()["location"]

    def format(self) -> str:
        """Return the table's format, or the session default if the table doesn't exist yet."""
        return (
            self._details()["provider"]
            if self.exists()
            else self.spark.conf.get("spark.sql.sources.default")
        )

    @property
    def namespace(self) -> str:
        return self.name.rpartition(".")[0] or self.spark.catalog.currentDatabase()

    def default_location(self) -> str:
        """Return the location where the catalog would create the table."""
        return f"{namespace_location(self.spark, self.namespace)}/{self.name.rpartition('.')[2].lower()}"

    def sibling(self, suffix: str) -> Table:
        """Return the table named ``<name>_<suffix>``."""
        return Table(self.spark, f"{self.name}_{suffix}")

    @property
    def quarantine(self) -> Table:
        """The quarantine table for records rejected from this table."""
        return self.sibling("quarantine")

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the table's rows as they are appended."""
        return file_stream_reader(self.spark, max_files).table(self.name)

    def create(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create the table from ``rows``; fail if it exists."""
        rows.write.saveAsTable(
            self.name, mode="errorifexists", partitionBy=list(partition_by) or None
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must not be derived from it."""
        rows.write.saveAsTable(self.name, self.format(), "overwrite")

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table from ``rows``.

        The existing table is dropped only after a staging table is fully written, so ``rows`` may
        be derived from it and a failed write leaves it unchanged.
        """
        if not self.exists():
            self.create(rows)
            return
        staging_table = self.sibling(f"next_{uuid.uuid4().hex[:8]}")
        staging_table.create(rows)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        name_without_catalog = ".".join(self.name.split(".")[-2:])
        self.spark.sql(
            f"ALTER TABLE {staging_table.name} RENAME TO {name_without_catalog}"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows by column name, creating the table if it doesn't exist.

        Rejects type mismatches that Spark would silently cast, such as an int into a string column.
        """
        if self.exists():
            require_same_columns(self.read().schema, rows.schema, self.name)
        rows.write.saveAsTable(self.name, self.format(), "append")

    def replace_partitions(
        self, rows: DataFrame, partition_column: str, partition_values: Collection = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``partition_values``."""
        incoming_partitions_df = rows.select(partition_column).distinct()
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        rows = rows.hint("rebalance", partition_column)
        if not self.exists():
            self.create(rows, [partition_column])
            return
        schema = self.read().schema
        require_same_columns(schema, rows.schema, self.name)
        self.require_partitioned_by(partition_column)
        with session_setting(
            rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            rows.select(schema.names).write.insertInto(self.name, overwrite=True)
        for value in set(partition_values) - {
            value for (value,) in incoming_partitions_df.collect()
        }:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partition_column} = {{value}}) FROM {{none}} SELECT *",
                value=None if value is None else str(value),
                none=rows.select(schema.names).drop(partition_column).limit(0),
            )

    def require_partitioned_by(self, partition_column: str) -> None:
        columns = self.spark.catalog.listColumns(self.name)
        if [column.name for column in columns if column.isPartition] != [
            partition_column
        ]:
            raise SchemaMismatch(
                f"{self.name} is not partitioned by {partition_column}"
            )


@dataclass(frozen=True)
class ParquetExport:
    """A read-only table outside the catalog, stored as a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    path: str

    @cached_property
    def schema(self) -> StructType:
        return self.spark.read.parquet(self.path).schema

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        path = self.path
        if files.is_file(self.spark, path):
            # The streaming file source requires a folder or a glob, so use a glob matching only this file.
            folder, slash, name = path.rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        return (
            file_stream_reader(self.spark, max_files).schema(self.schema).parquet(path)
        )


ReadableTable = Table | ParquetExport


def open_table(spark: SparkSession, address: str) -> ReadableTable:
    """Open a table for reading by catalog name, or by path if ``address`` contains a slash."""
    return ParquetExport(spark, address) if "/" in address else Table(spark, address)


def source_table(spark: SparkSession, source: str, name: str) -> ReadableTable:
    """Open table ``name`` in ``source``, either a namespace or a folder containing ``<name>.parquet``."""
    source = str(source)
    if _CATALOG_NAME.fullmatch(source):
        return Table(spark, f"{source}.{name}")
    return ParquetExport(spark, f"{source.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all rows of a source table; see :func:`source_table`."""
    return source_table(spark, source, name).read()
