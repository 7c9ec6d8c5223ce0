"""Tests for catalog tables, workspaces and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from scoreflow.session import ensure_checkpoint_dir
from scoreflow.sources import files
from scoreflow.sources.tables import SchemaMismatch, Table, read_table


@pytest.fixture
def table(spark, workspace) -> Table:
    table = workspace.table("wines")
    table.create(spark.sql("SELECT 1L AS id, 'a' AS name"))
    return table


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_create_fails_if_table_exists(spark, table):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        table.create(spark.sql("SELECT 2L AS id, 'b' AS name"))
    assert read_sorted_rows(table) == [(1, "a")]


def test_append_matches_columns_by_name(spark, table):
    table.append(spark.sql("SELECT 'b' AS name, 2L AS id"))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("2L AS id", "name is missing"),
        ("2L AS id, 'b' AS name, 3 AS lot", "lot is extra"),
        ("2L AS id, 7 AS name", "name is int instead of string"),
    ],
)
def test_append_rejects_schema_mismatch(spark, table, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        table.append(spark.sql(f"SELECT {columns}"))
    assert read_sorted_rows(table) == [(1, "a")]


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().selectExpr("id + 1 AS other"))
    assert table.read().columns == ["other"] and read_sorted_rows(table) == [(2,)]


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="broken"):
        table.replace(table.read().selectExpr("bigint(raise_error('broken')) AS id"))
    assert read_sorted_rows(table) == [(1, "a")]


def test_replace_partitions_overwrites_only_matching_partitions(spark, workspace):
    table = workspace.table("daily")
    table.replace_partitions(
        spark.sql("VALUES (1, 'old'), (2, 'old') AS (day, note)"), "day"
    )
    table.replace_partitions(
        spark.sql("VALUES (2, 'new'), (3, 'new') AS (day, note)"), "day"
    )
    assert read_sorted_rows(table) == [("new", 2), ("new", 3), ("old", 1)]


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    with pytest.raises(SchemaMismatch, match="not partitioned"):
        table.replace_partitions(spark.sql("SELECT 2L AS id, 'b' AS name"), "id")
    assert read_sorted_rows(table) == [(1, "a")]


def test_read_table_accepts_namespace_as_source(spark, workspace, table):
    assert read_table(spark, workspace.namespace, "wines").count() == 1


def test_rejects_invalid_table_name(spark):
    with pytest.raises(ValueError, match="not a catalog name"):
        Table(spark, "wines; DROP TABLE wines")


def test_add_folder_once_is_atomic_and_idempotent(spark, tmp_path):
    def write_and_fail(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        files.add_folder_once(spark, f"{tmp_path}/part", write_and_fail)
    assert not list(tmp_path.iterdir())
    assert files.add_folder_once(
        spark, f"{tmp_path}/part", spark.range(3).write.parquet
    )
    assert not files.add_folder_once(spark, f"{tmp_path}/part", write_and_fail)
    assert spark.read.parquet(f"{tmp_path}/part").count() == 3


def test_temporary_workspace_is_under_checkpoint_dir(spark, workspace):
    assert ensure_checkpoint_dir(spark).removeprefix("file:") in workspace.folder


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
