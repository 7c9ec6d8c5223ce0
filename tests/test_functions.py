"""Tests for column functions against pure Python equivalents."""

import math
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreflow.functions.labels import random_key, to_yes_no
from scoreflow.functions.numbers import (
    floor_divide,
    is_numeric,
    log_loss,
    parse_double,
    uniform,
    parse_int,
)
from scoreflow.functions.times import epoch_to_timestamp, utc_day, utc_hour
from scoreflow.session import create_local_df, session_setting
from tests import brute_force, made_up
from tests.compare import rows_of


def evaluate_column(spark, values, data_type, column) -> list:
    df = create_local_df(spark, [{"v": value} for value in values], f"v {data_type}")
    return [row["result"] for row in rows_of(df.select(column.alias("result")))]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0123456789.eE+- \tdfN", max_size=7), min_size=100))
def test_numeric_parsing_matches_reference_grammar(spark, texts):
    texts = [
        *texts,
        *made_up.EDGE_CASE_TEXTS,
        *made_up.EDGE_CASE_GRADES,
        "1e-400",
        "0." + "3" * 2_000,
    ]
    expected = list(map(brute_force.numeric, texts))
    assert evaluate_column(spark, texts, "string", parse_double("v")) == expected
    assert evaluate_column(spark, texts, "string", is_numeric(F.col("v"))) == [
        value is not None for value in expected
    ]
    assert evaluate_column(spark, texts, "string", parse_int("v")) == list(
        map(brute_force.whole, texts)
    )


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [
        0,
        499,
        500,
        -1,
        -500,
        -501,
        (1 << 63) - 1,
        -(1 << 63),
        500 * (1 << 50) - 1,
    ]
    assert evaluate_column(spark, numbers, "bigint", floor_divide("v", 500)) == [
        n // 500 for n in numbers
    ]


def test_to_yes_no_maps_only_zero_false_and_null_to_no(spark):
    labels = evaluate_column(
        spark, [0.0, 1.0, math.nan, None, -2.0], "double", to_yes_no(F.col("v"))
    )
    assert labels == ["no", "yes", "yes", "no", "yes"]
    assert evaluate_column(
        spark, [True, False, None], "boolean", to_yes_no(F.col("v"))
    ) == ["yes", "no", "no"]


def test_log_loss_is_finite_for_extreme_margins(spark):
    losses = evaluate_column(
        spark, [-1_000.0, 0.0, 1_000.0], "double", log_loss(F.col("v"), F.lit(True))
    )
    assert losses == [1_000.0, math.log(2), 0.0]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 1, 23, tzinfo=UTC),
    ]
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        assert evaluate_column(spark, timestamps, "timestamp", utc_day("v")) == [
            date(1969, 12, 31),
            date(2025, 3, 1),
        ]
        hours = evaluate_column(spark, timestamps, "timestamp", utc_hour("v"))
    assert hours == [datetime(1969, 12, 31, 23, tzinfo=UTC), timestamps[1]]


def test_epoch_to_timestamp_preserves_fractional_seconds(spark):
    assert evaluate_column(spark, [0], "int", epoch_to_timestamp(1743465600.001)) == [
        datetime(2025, 4, 1, 0, 0, 0, 1_000, UTC)
    ]


def test_random_keys_are_distinct_hex(spark):
    keys_df = spark.range(1_000).select(random_key().alias("key"))
    assert (
        keys_df.where(F.col("key").rlike("^[0-9a-f]{32}$")).distinct().count() == 1_000
    )


def test_samples_are_uniform_and_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        sorted(
            spark.range(5_000, numPartitions=num_partitions)
            .select("id", uniform(3, "id"))
            .collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    samples = [sample for _, sample in single_partition_rows]
    assert (
        0 <= min(samples)
        and max(samples) < 1
        and abs(sum(samples) / 5_000 - 0.5) < 0.02
    )
