"""Topics backed by Kafka, a folder or a table.

Every topic is read as *records* with the columns of ``RECORD_SCHEMA``, and is written as
*messages* with a ``key`` and a ``value``. Jobs therefore run unchanged on any backend.
"""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreflow.partitioning import repartition_if_few_splits
from scoreflow.sources import files
from scoreflow.sources.tables import ReadableTable, file_stream_reader, source_table

RECORD_SCHEMA = (
    "partition_no int, record_offset bigint, record_key binary, record_value binary,"
    " topic string, record_ts timestamp, timestamp_type int"
)
RECORD_ID = ("partition_no", "record_offset")

_KAFKA_FORMAT = "kafka"

# Maps the columns of Spark's Kafka source to their names in RECORD_SCHEMA.
_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "record_offset",
    "key": "record_key",
    "value": "record_value",
    "topic": "topic",
    "timestamp": "record_ts",
    "timestampType": "timestamp_type",
}
RECORD_COLUMNS = tuple(_KAFKA_COLUMNS.values())

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# Target records per task: the maximum per file, and the per-core limit of a micro-batch.
_RECORDS_PER_TASK = 1_000_000


def max_batch_records(spark: SparkSession, at_most: float = math.inf) -> int:
    """Return the micro-batch record limit, sized for one task per core and capped at ``ceil(at_most)``."""
    return max(
        math.ceil(
            min(at_most, _RECORDS_PER_TASK * spark.sparkContext.defaultParallelism)
        ),
        1,
    )


class ReadableTopic(Protocol):
    """A topic that jobs can read."""

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""

    def read_stream(self, max_records: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``max_records`` records per micro-batch.

        The default limit scales with the size of the cluster.
        """


class Topic(ReadableTopic, Protocol):
    """A topic that jobs can read and publish to."""

    def publish(self, messages_df: DataFrame) -> None:
        """Write messages in one batch job."""

    def publish_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of messages from within its streaming query."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""


@dataclass(frozen=True)
class KafkaConnection:
    """Kafka connection and authentication settings; ``client_options`` are passed through unchanged."""

    bootstrap_servers: str
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    jaas_config: str | None = field(default=None, repr=False)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        client_config = {
            "bootstrap.servers": self.bootstrap_servers,
            "security.protocol": self.security_protocol,
        }
        if self.security_protocol.startswith("SASL"):
            client_config["sasl.mechanism"] = self.sasl_mechanism
        if self.jaas_config is not None:
            client_config["sasl.jaas.config"] = self.jaas_config
        return {
            f"kafka.{name}": value
            for name, value in {**client_config, **self.client_options}.items()
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes; requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    name: str
    connection: KafkaConnection

    def reader_options(self, max_records: int | None = None) -> dict[str, str]:
        return {
            **self.connection.options(),
            "subscribe": self.name,
            # Applies only to a new stream; checkpointed offsets take precedence.
            "startingOffsets": "earliest",
            # Offset ranges are split by size, which spreads a hot partition across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            # Batch reads ignore this limit.
            "maxOffsetsPerTrigger": str(max_records or max_batch_records(self.spark)),
        }

    def writer_options(self) -> dict[str, str]:
        return {**self.connection.options(), "topic": self.name}

    def read(self) -> DataFrame:
        reader = self.spark.read.format(_KAFKA_FORMAT).options(**self.reader_options())
        return reader.load().withColumnsRenamed(_KAFKA_COLUMNS)

    def read_stream(self, max_records: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format(_KAFKA_FORMAT).options(
            **self.reader_options(max_records)
        )
        return reader.load().withColumnsRenamed(_KAFKA_COLUMNS)

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.write.format(_KAFKA_FORMAT).options(**self.writer_options()).mode(
            "append"
        ).save()

    def publish_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        self.publish(messages_df)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.format(_KAFKA_FORMAT).options(
            **self.writer_options()
        )


class FileBackedTopic(ABC):
    """Base class for reading topics stored in files; micro-batches consist of whole files."""

    @abstractmethod
    def scan(self) -> DataFrame:
        """Read the records, partitioned by file split."""

    @abstractmethod
    def _stream_files(self, max_files: int | None) -> DataFrame:
        """Stream the records, with at most ``max_files`` files per micro-batch."""

    def read(self) -> DataFrame:
        return repartition_if_few_splits(self.scan(), *RECORD_ID)

    def read_stream(self, max_records: int | None = None) -> DataFrame:
        if max_records is not None:
            return self._stream_files(self._files_within(max_records))
        return repartition_if_few_splits(
            self._stream_files(None), *RECORD_ID, scan=self.scan()
        )

    def _files_within(self, max_records: int) -> int:
        record_counts_df = self.scan().groupBy("_metadata.file_path").count()
        max_file_records = record_counts_df.agg(F.max("count")).first()[0] or 1
        if max_file_records > max_records:
            raise ValueError(
                f"a file of {max_file_records} records exceeds the batch limit of {max_records};"
                " a stream that keeps state, or that began without a limit, takes whole files"
            )
        return max_records // max_file_records


@dataclass(frozen=True)
class TableBackedTopic(FileBackedTopic):
    """A read-only topic whose records are stored in a table."""

    table: ReadableTable

    def scan(self) -> DataFrame:
        return self.table.read()

    def _stream_files(self, max_files: int | None) -> DataFrame:
        return self.table.read_stream(max_files)


@dataclass(frozen=True)
class FolderTopic(FileBackedTopic):
    """A topic in a shared folder, for deployments without a broker; supports one writer at a time.

    Each publication is committed atomically and only once as a subfolder, so replaying a
    micro-batch produces no duplicates.
    """

    spark: SparkSession
    path: str

    def scan(self) -> DataFrame:
        return self._load(self.spark.read)

    def _stream_files(self, max_files: int | None) -> DataFrame:
        return self._load(file_stream_reader(self.spark, max_files))

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def publication_count(self) -> int:
        return files.count_entries(self.spark, self.path)

    def publish(self, messages_df: DataFrame) -> None:
        self._add(messages_df, uuid.uuid4().hex)

    def publish_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts from the same checkpoint.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError("publishing a stream needs PySpark's pinned-thread mode")
        self._add(messages_df, f"{query_id}-{batch_id}")

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        files.make_folder(self.spark, self.path)
        return messages_df.writeStream.foreachBatch(self.publish_batch)

    def _add(self, messages_df: DataFrame, publication_id: str) -> None:
        """Write one topic partition per task, at offsets above those of all earlier publications."""
        base_offset = self.publication_count() << _ROW_BITS
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        records_df = messages_df.select(
            F.spark_partition_id().alias("partition_no"),
            (row_index + base_offset).alias("record_offset"),
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
            F.lit(self.path.rpartition("/")[2]).alias("topic"),
            F.current_timestamp().alias("record_ts"),
            F.lit(0).alias("timestamp_type"),
        )
        files.add_folder_once(
            self.spark, f"{self.path}/{publication_id}", records_df.write.parquet
        )

    def restore(self, records_df: DataFrame) -> None:
        """Append retained records, preserving their partitions, offsets and timestamps."""
        write = records_df.select(*RECORD_COLUMNS).write.parquet
        files.add_folder_once(self.spark, f"{self.path}/{uuid.uuid4().hex}", write)


def open_topic(
    spark: SparkSession, address: str, connection: KafkaConnection | None
) -> Topic:
    """Open the Kafka topic named ``address`` or, without a connection, the folder at that path."""
    if connection is not None:
        return KafkaTopic(spark, address, connection)
    if "/" not in address:
        raise ValueError(
            f"the topic {address!r} needs a Kafka connection, or must be a folder's path"
        )
    return FolderTopic(spark, address.rstrip("/"))


def source_topic(spark: SparkSession, source: str) -> TableBackedTopic:
    """Open the topic of incoming events, backed by the ``source_topic`` table in ``source``."""
    return TableBackedTopic(source_table(spark, source, "source_topic"))
