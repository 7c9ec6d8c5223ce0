"""Tests for file-backed topics and for Kafka connector options and schemas."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from scoreflow.plans import stages
from scoreflow.sources import topics
from scoreflow.sources.topics import (
    RECORD_COLUMNS,
    FolderTopic,
    KafkaConnection,
    KafkaTopic,
    open_topic,
)
from scoreflow.wine import PREDICTION_COLUMN
from tests.made_up import GOOD

# Dummy broker address and credentials for testing.
JAAS_CONFIG = 'org.apache.kafka.common.security.plain.PlainLoginModule required username="u" password="p";'
CONNECTION = KafkaConnection("broker.invalid:9093", jaas_config=JAAS_CONFIG)
CLIENT_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9093",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": JAAS_CONFIG,
}


def make_messages(spark, start_key: int, count: int):
    return spark.range(start_key, start_key + count, numPartitions=3).selectExpr(
        "string(id) AS key", "'v' AS value"
    )


def test_kafka_options(spark):
    topic = KafkaTopic(spark, "wine_events", CONNECTION)
    assert topic.writer_options() == {**CLIENT_OPTIONS, "topic": "wine_events"}
    assert topic.reader_options(max_records=500) == {
        **CLIENT_OPTIONS,
        "subscribe": "wine_events",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_limits_offsets_per_trigger_by_default(spark):
    limit = KafkaTopic(spark, "wine_events", CONNECTION).reader_options()[
        "maxOffsetsPerTrigger"
    ]
    assert int(limit) == 1_000_000 * spark.sparkContext.defaultParallelism


def test_plaintext_connection_has_no_sasl_options():
    connection = KafkaConnection(
        "broker.invalid:9092", "PLAINTEXT", client_options={"acks": "all"}
    )
    assert set(connection.options()) == {
        "kafka.bootstrap.servers",
        "kafka.security.protocol",
        "kafka.acks",
    }


def test_connection_repr_omits_credentials():
    assert "password" not in repr(CONNECTION)


@pytest.fixture
def sent(spark, tmp_path, monkeypatch) -> Path:
    """Replace Spark's Kafka connector with a fake that has the same schema; return its output file path."""
    output_path, event = tmp_path / "sent.jsonl", GOOD

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.topic = options["subscribe"]

        def partitions(self, *offsets):
            return [InputPartition(3)]

        def read(self, partition):
            yield b"k", event, self.topic, partition.value, 17, datetime(2025, 3, 1), 0

    class FakeKafkaStreamReader(FakeKafkaReader, DataSourceStreamReader):
        def initialOffset(self):
            return {"next": 17}

        def latestOffset(self):
            return {"next": 18}

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.topic = options["topic"]

        def write(self, rows):
            with output_path.open("a") as file:
                file.writelines(json.dumps([self.topic, *row]) + "\n" for row in rows)
            return WriterCommitMessage()

    class FakeKafkaStreamWriter(FakeKafkaWriter, DataSourceStreamWriter):
        def commit(self, messages, batchId):
            """No-op: write() has already appended the messages to the file."""

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

        def streamWriter(self, schema, overwrite):
            return FakeKafkaStreamWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "_KAFKA_FORMAT", FakeKafkaDataSource.name())
    return output_path


def test_kafka_topic_reads_records_and_publishes_messages(spark, sent):
    topic = open_topic(spark, "wine_events", CONNECTION)
    (record,) = topic.read().collect()
    assert set(record.asDict()) == set(RECORD_COLUMNS)
    assert (record.topic, record.partition_no, record.record_offset) == (
        "wine_events",
        3,
        17,
    )
    topic.publish(make_messages(spark, 5, 1))
    assert json.loads(sent.read_text()) == ["wine_events", "5", "v"]


def test_scoring_and_publishing_streams_run_on_kafka_topics(
    spark, odd, workspace, sent
):
    events, predictions = (
        open_topic(spark, name, CONNECTION) for name in ("events", "predictions")
    )
    table_name = workspace.table("scored").name
    registry_path = f"{odd}/model_versions.parquet"
    stages.score_events(
        spark, events, registry_path, table_name, workspace.checkpoint("in")
    )
    stages.publish_predictions(
        spark, table_name, predictions, workspace.checkpoint("out")
    )
    topic, key, value = json.loads(sent.read_text())
    assert (topic, len(key), json.loads(value)[PREDICTION_COLUMN]) == (
        "predictions",
        32,
        "yes",
    )


def test_open_topic_by_name_requires_kafka_connection(spark):
    with pytest.raises(ValueError, match="needs a Kafka connection"):
        open_topic(spark, "wine_events", None)


def test_offsets_are_unique_and_increase_across_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(make_messages(spark, 0, 30))
    topic.publish(make_messages(spark, 30, 30))
    records = sorted(topic.read().collect(), key=lambda record: int(record.record_key))
    assert (
        len({(record.partition_no, record.record_offset) for record in records}) == 60
    )
    assert max(r.record_offset for r in records[:30]) < min(
        r.record_offset for r in records[30:]
    )


def test_rejects_batch_limit_below_file_record_count(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(make_messages(spark, 0, 30))
    with pytest.raises(ValueError, match="exceeds the batch limit"):
        topic.read_stream(max_records=9)
