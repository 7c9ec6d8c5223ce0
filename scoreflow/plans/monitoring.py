"""Monitoring reports on producer events: JSON fields, lag, duplicates and feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.numbers import floor_divide
from scoreflow.functions.times import utc_day
from scoreflow.operators.drift import population_stability_index
from scoreflow.operators.events import valid_events
from scoreflow.operators.members import count_json_fields
from scoreflow.operators.samples import filter_labelled_samples, read_wine_samples
from scoreflow.partitioning import coalesce_scan
from scoreflow.sources.topics import source_topic
from scoreflow.wine import JSON_NAMES

_LAG_PERCENTILES = (50, 95, 99)
_LAG_ACCURACY = 10_000

# Theta sketches are exact up to 2^14 distinct values, with a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def _read_events_with_date(spark: SparkSession, source: str) -> DataFrame:
    events = valid_events(source_topic(spark, source).read())
    return events.withColumn("event_date", utc_day("record_ts"))


def event_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Count the JSON fields that producers send, by type, and flag whether each is in the model's schema."""
    field_counts = count_json_fields(source_topic(spark, source).read())
    return field_counts.withColumn(
        "in_schema", F.col("member_name").isin(*JSON_NAMES.values())
    )


def producer_lag_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily percentiles of the lag from event timestamp to record timestamp, in milliseconds."""
    lag_ms = floor_divide(
        "unix_micros(record_ts) - unix_micros(processing_time)", 1_000
    )
    daily_stats = (
        coalesce_scan(_read_events_with_date(spark, source))
        .select("event_date", lag_ms.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count("lag").alias("event_count"),
            F.min("lag").alias("min_lag_ms"),
            F.max("lag").alias("max_lag_ms"),
            F.percentile_approx(
                "lag", [p / 100 for p in _LAG_PERCENTILES], _LAG_ACCURACY
            ).alias("lags"),
        )
    )
    percentiles = {
        f"p{p}_lag_ms": F.col("lags")[i] for i, p in enumerate(_LAG_PERCENTILES)
    }
    return daily_stats.where("event_count > 0").withColumns(percentiles).drop("lags")


def distinct_events_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily distinct key and wine counts to show how much scoring is duplicated."""

    def estimate_distinct_count(hash_sql: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.expr(hash_sql), _SKETCH_BITS)
        )

    return (
        coalesce_scan(_read_events_with_date(spark, source))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            estimate_distinct_count(
                "if(record_key IS NULL, NULL, xxhash64(record_key))"
            ).alias("distinct_keys"),
            estimate_distinct_count("xxhash64(features)").alias("distinct_wines"),
        )
    )


def feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure daily feature drift from the training data using the population stability index (PSI)."""
    baseline = filter_labelled_samples(read_wine_samples(spark, source))
    drift = population_stability_index(
        baseline, _read_events_with_date(spark, source), "event_date"
    )
    return drift.withColumnRenamed("row_count", "event_count")


JOBS = (
    event_field_census,
    producer_lag_percentiles,
    distinct_events_per_day,
    feature_drift,
)
