"""Helpers for comparing actual and expected rows, ignoring order and with a floating-point tolerance."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering each Parquet table in the ``source`` directory as a view."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame | pa.Table) -> list[dict]:
    return (df if isinstance(df, pa.Table) else df.toArrow()).to_pylist()


def _sort_key(row: dict) -> tuple:
    def normalize(value) -> str:
        if isinstance(value, datetime) and value.tzinfo:
            value = value.astimezone(UTC)
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    return tuple(normalize(row[name]) for name in sorted(row))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | pa.Table | list[dict]
) -> None:
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else rows_of(data), key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
