"""Keyed tables converge to the same result regardless of input order or where the stream crashes."""

import random

import pytest
from pyspark.sql.types import StructType

from scoreflow.plans import live_tables
from scoreflow.plans.sql import load_statement
from scoreflow.session import create_local_df
from scoreflow.streaming.keyed_table import KeyedTable
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_after_writing


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (live_tables.stream_latest_prediction_per_key, "source_topic"),
        (live_tables.stream_hourly_predictions, "source_topic"),
        (live_tables.stream_best_run, "metric_log"),
    ],
)
def test_table_matches_batch_sql_after_each_input_file(
    spark, workspace, tmp_path, job, streamed
):
    tables = made_up.edge_case_tables()
    stream_rows = tables.pop(streamed)
    random.Random(0).shuffle(stream_rows)
    source = made_up.write_source(tmp_path, **tables)
    for file_index in range(3):
        made_up.add_file(tmp_path, streamed, stream_rows[file_index::3])
        if file_index == 1:
            with crash_after_writing("batch_id=1"):
                job(spark, source, workspace.namespace)
        assert_same_rows(
            job(spark, source, workspace.namespace),
            run_sql(load_statement(job.__name__), source),
        )


def test_upserts_and_deletes_persist_across_snapshots_and_replays(spark, workspace):
    schema = StructType.fromDDL("name string, version int, value int")
    table = workspace.table("current")
    checkpoint = workspace.checkpoint("current")
    keyed_table = KeyedTable(
        table, schema, checkpoint, "name", ["version"], "value IS NULL"
    )
    rng, latest_by_key = random.Random(0), {}
    versions = rng.sample(range(100), 30)
    for batch_id in range(6):
        changes = [
            {
                "name": rng.choice("abcdef"),
                "version": version,
                "value": rng.choice([None, 1, 2]),
            }
            for version in versions[batch_id::6]
            if batch_id != 3
        ]
        for change in sorted(
            [*changes, *latest_by_key.values()], key=lambda change: change["version"]
        ):
            latest_by_key[change["name"]] = change
        assert keyed_table.upsert(create_local_df(spark, changes, schema), batch_id)
        assert not keyed_table.upsert(create_local_df(spark, changes, schema), batch_id)
        assert_same_rows(
            table.read(),
            [row for row in latest_by_key.values() if row["value"] is not None],
        )


def test_keyed_table_storage_stays_proportional_to_key_count_after_many_batches(
    spark, workspace
):
    def make_batch(batch_id: int):
        return spark.range(5 * batch_id, 5 * batch_id + 40, 1, 1).selectExpr(
            "id", f"{batch_id} AS value"
        )

    keyed_table = KeyedTable(
        workspace.table("current"),
        make_batch(0).schema,
        workspace.checkpoint("current"),
        "id",
    )
    for batch_id in range(50):
        keyed_table.upsert(make_batch(batch_id), batch_id)
    assert not keyed_table.upsert(make_batch(49), 49)
    assert dict(keyed_table.table.read().collect()) == {
        key: min(key // 5, 49) for key in range(285)
    }
    assert (
        spark.read.parquet(workspace.table("current_changes").location()).count()
        <= 2 * 285 + 40
    )
