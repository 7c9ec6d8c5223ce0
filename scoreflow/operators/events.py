"""Validate records and separate valid events from rejected records.

A record is a *valid event* if its value is a single standard JSON object, encoded as UTF-8, in which
each measure is a numeric string or a finite number, and every other feature is a finite number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from scoreflow.features import WINE_FEATURES, FeatureSchema, member_name
from scoreflow.functions.numbers import is_numeric
from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.operators.members import feature_cells, field_columns, with_parsed_fields
from scoreflow.operators.messages import parse_row
from scoreflow.operators.samples import filter_complete_samples, with_features
from scoreflow.sources.topics import RECORD_COLUMNS, RECORD_ID


def _reason_struct(reason: str, feature_name: Column) -> Column:
    return F.struct(F.lit(reason), feature_name).cast(
        "struct<reason string, feature_name string>"
    )


def _rejection_reason(schema: FeatureSchema) -> Column:
    """Return the rejection reason for a record known to be invalid; requires ``members`` and ``cells``."""

    def find_first_feature(
        names: Sequence[str],
        values: Column | str,
        predicate: Callable[[Column], Column],
    ) -> Column:
        position = F.array_position(F.transform(values, predicate), True)
        return F.get(
            F.lit([member_name(name) for name in names]), (position - 1).cast("int")
        )

    payload = F.col("record_value").cast("string")
    null_feature = F.lit(None)
    first_missing = F.coalesce(
        find_first_feature(schema.measures, "members.measures", F.isnull),
        find_first_feature(schema.numbers, feature_cells(schema.numbers), F.isnull),
    )
    first_invalid = F.coalesce(
        find_first_feature(
            schema.measures, "members.measures", lambda measure: ~is_numeric(measure)
        ),
        find_first_feature(
            schema.numbers,
            "members.numbers",
            lambda number: number.isNull() | (F.abs(number) == float("inf")),
        ),
    )
    return (
        F.when(
            payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z"),
            _reason_struct("empty", null_feature),
        )
        .when(F.isnull("members"), _reason_struct("malformed", null_feature))
        .when(
            F.isnotnull("cells") & first_missing.isNotNull(),
            _reason_struct("missing_feature", first_missing),
        )
        .otherwise(_reason_struct("bad_feature", first_invalid))
    )


def check_events(
    records: DataFrame, schema: FeatureSchema = WINE_FEATURES
) -> DataFrame:
    """Parse and validate batch or streaming records without dropping any.

    Adds a column per feature in ``schema``, ``processing_time`` and a ``valid`` flag. For valid records,
    ``features`` holds the numeric values. For invalid ones, the ``fault`` struct holds the first
    applicable ``reason`` (``empty``, ``malformed``, ``missing_feature``, ``bad_feature``) and the first
    affected ``feature_name``.
    """
    parsed_df = with_parsed_fields(records, schema).select("*", *field_columns(schema))
    checked_df = with_features(parsed_df, schema).withColumnRenamed("complete", "valid")
    return checked_df.withColumn(
        "fault", F.when(~F.col("valid"), _rejection_reason(schema))
    ).drop("members", "cells")


def check_rows(
    records: DataFrame, schema: StructType, features: Sequence[str]
) -> DataFrame:
    """Like :func:`check_events`, for records that each contain a table ``row`` with the given schema.

    A record is valid if it matches the schema and every column in ``features`` holds a finite number.
    """
    feature_cols = {name: F.col("row")[name] for name in features}

    def is_finite_number(name: str) -> Column:
        if isinstance(schema[name].dataType, StringType):
            return is_numeric(feature_cols[name])
        return F.abs(feature_cols[name].cast("double")) < float("inf")

    first_missing = F.coalesce(
        *(F.when(col.isNull(), name) for name, col in feature_cols.items())
    )
    first_invalid = F.coalesce(
        *(F.when(~is_finite_number(name), name) for name in feature_cols)
    )
    rejection_reason = (
        F.when(F.isnull("row"), _reason_struct("malformed", F.lit(None)))
        .when(
            first_missing.isNotNull(), _reason_struct("missing_feature", first_missing)
        )
        .when(first_invalid.isNotNull(), _reason_struct("bad_feature", first_invalid))
    )
    feature_struct = F.struct(
        *(
            feature_cols[name].try_cast("double").alias(f"input_{i}")
            for i, name in enumerate(features)
        )
    )
    parsed_df = records.withColumn("row", with_pushdown_barrier(parse_row(schema)))
    return parsed_df.withColumns(
        {"fault": rejection_reason, "features": feature_struct}
    ).withColumn("valid", F.isnull("fault"))


def valid_events(records: DataFrame) -> DataFrame:
    """Return the valid events in ``records``, with the columns that :func:`check_events` adds."""
    return filter_complete_samples(
        with_parsed_fields(records).select(*records.columns, *field_columns())
    )


def event_or_rejection(keep: Sequence[str | Column]) -> list[Column]:
    """Return ``event`` and ``rejection`` struct columns, exactly one of which is non-null per checked record.

    Only a rejection includes the raw payload; an event contains the record ID and the ``keep`` columns.
    """
    is_valid = F.col("valid")
    return [
        F.when(is_valid, F.struct(*RECORD_ID, *keep)).alias("event"),
        F.when(
            ~is_valid, F.struct(*RECORD_COLUMNS, "fault.reason", "fault.feature_name")
        ).alias("rejection"),
    ]


def sort_out(checked: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Project checked records to the :func:`event_or_rejection` columns, for caching while both outputs are written.

    Spark caches a struct with a single copy, whereas it would try several encodings on each string column.
    """
    return checked.select(event_or_rejection(keep))


def select_accepted(classified_df: DataFrame) -> DataFrame:
    """Select the valid events from the output of :func:`sort_out`."""
    return classified_df.where("event IS NOT NULL").select("event.*")


def select_rejected(classified_df: DataFrame) -> DataFrame:
    """Select the rejected records, unchanged, with their ``reason`` and ``feature_name``."""
    return classified_df.where("rejection IS NOT NULL").select("rejection.*")
