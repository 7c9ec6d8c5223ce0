"""Tests for compacting a batch table between runs of the streaming query that publishes it."""

from threading import get_ident

import pytest
from scoreflow.plans.stages import compact_table
from scoreflow.sources import files
from scoreflow.streaming.batches import BatchTable


@pytest.fixture
def batches(spark, workspace) -> BatchTable:
    return BatchTable.open(
        workspace.table("scored"),
        spark.range(0).schema,
        workspace.checkpoint("scoring"),
    )


def append(batches: BatchTable, *batch_ids: int) -> list[bool]:
    """Append two identical rows per batch, with ``id`` set to the batch ID."""
    spark = batches.table.spark
    return [
        batches.append(
            spark.range(0, 2, 1, 2).selectExpr(f"{batch_id}L AS id"), batch_id
        )
        for batch_id in batch_ids
    ]


def read_stored_ids(batches: BatchTable) -> list[int]:
    rows = batches.table.sibling("all").read().collect()
    assert all(row.id == row.batch_id for row in rows) and sorted(rows) == sorted(
        batches.read().collect()
    )
    return sorted(row.id for row in rows)


def rows_up_to(batch_count: int) -> list[int]:
    return sorted(2 * list(range(batch_count)))


def test_compaction_reports_replaced_partitions_and_skips_large_ones(spark, batches):
    append(batches, *range(6))
    batches.append(spark.range(20_000).selectExpr("xxhash64(id) AS id"), 6)
    sizes = batches.partition_sizes()
    replaced_df = compact_table(
        spark, batches.table.name, target_file_bytes=4 * sizes[0]
    )
    assert dict(replaced_df.collect()) == {
        batch_id: sizes[batch_id] for batch_id in range(6)
    }
    assert batches.partition_sizes() == sizes and batches.read().count() == 20_012
    assert (
        batches.read()
        .where("batch_id < 6")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        == 2
    )


def test_directory_listing_avoids_per_entry_py4j_calls(spark, tmp_path, monkeypatch):
    names = [f"batch_id={i}" for i in range(300)] + ["a b,ü%20"]
    for name in (*names, "_hidden"):
        (tmp_path / name).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    caller_thread_ids = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *a, **k: caller_thread_ids.append(get_ident()) or send(*a, **k),
    )
    assert sorted(files.entry_names(spark, str(tmp_path))) == sorted(names)
    assert caller_thread_ids.count(get_ident()) < 100
