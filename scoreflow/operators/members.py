"""Parse the top-level JSON fields of records whose values may be malformed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.features import WINE_FEATURES, FeatureSchema, member_name
from scoreflow.functions.json_cells import (
    cell_number,
    cell_text,
    cell_type,
    is_nested,
    deduplicate_members,
    extract_raw_nested_json,
    parse_members,
    parse_object,
)
from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.functions.times import parse_timestamp
from scoreflow.operators.messages import key_text, value_text
from scoreflow.sources.topics import RECORD_ID
from scoreflow.wine import MEASURES, TIMESTAMP_FIELD

MEASURE_FIELDS = [member_name(name) for name in MEASURES]

_PLAIN_TEXT = '"[0123456789.]*"'
_PLAIN_NUMBER = r"(?:0|[123456789][0123456789]*)(?:\.[0123456789]+)?"


def _is_canonical_event(schema: FeatureSchema = WINE_FEATURES) -> Column:
    """Check whether the value has the exact layout ``encode_events`` writes for plain decimal numbers."""
    fields_pattern = "".join(
        f'"{member_name(name)}":{_PLAIN_TEXT if name in schema.measures else _PLAIN_NUMBER},'
        for name in schema.names
    )
    return (
        F.col("record_value")
        .cast("string")
        .rlike(rf'\A\{{{fields_pattern}"{TIMESTAMP_FIELD}":"[0123456789.:TZ+-]*"\}}\z')
    )


def _parse_canonical_fields(schema: FeatureSchema) -> Column:
    """Parse a canonical event from the quote-delimited tokens in ``pieces``: four per measure, two per number."""
    *offsets, timestamp_offset = accumulate(
        (4 if name in schema.measures else 2 for name in schema.names), initial=0
    )
    offset_by_name = dict(zip(schema.names, offsets))
    measures = (f"pieces[{offset_by_name[name] + 3}]" for name in schema.measures)
    numbers = (
        f"double(btrim(pieces[{offset_by_name[name] + 2}], ':,'))"
        for name in schema.numbers
    )
    return F.expr(f"""CASE WHEN pieces IS NOT NULL THEN struct(
            array({", ".join(measures)}) AS measures,
            array({", ".join(numbers)}) AS numbers,
            pieces[{timestamp_offset + 3}] AS stamp) END""")


def with_parsed_fields(
    records: DataFrame, schema: FeatureSchema = WINE_FEATURES
) -> DataFrame:
    """Add the ``members`` struct, which is null unless the value is a single JSON object.

    The struct holds the arrays ``measures`` and ``numbers`` and the timestamp string ``stamp``.
    Canonical events take a fast path that splits on quotes, which is several times cheaper than
    JSON parsing. All other values fall back to the JSON parser, whose result is added as ``cells``.
    """
    tokens = F.when(
        _is_canonical_event(schema), F.split(F.col("record_value").cast("string"), '"')
    )
    field_types = dict.fromkeys(
        (*map(member_name, schema.names), TIMESTAMP_FIELD), "string"
    )
    parsed = F.struct(
        F.transform(feature_cells(schema.measures), cell_text).alias("measures"),
        F.transform(feature_cells(schema.numbers), cell_number).alias("numbers"),
        cell_text(F.col(f"cells.{TIMESTAMP_FIELD}")).alias("stamp"),
    )
    return (
        records.withColumn("pieces", tokens)
        .withColumn("members", with_pushdown_barrier(_parse_canonical_fields(schema)))
        .withColumn(
            "cells",
            F.when(F.col("members").isNull(), parse_object(value_text(), field_types)),
        )
        .withColumn(
            "members",
            F.when(F.col("cells").isNotNull(), parsed).otherwise(F.col("members")),
        )
        .drop("pieces")
    )


def feature_cells(features: Sequence[str]) -> Column:
    """Return an array of the ``cells`` fields for the given features."""
    return F.expr(
        f"array({', '.join(f'cells.{member_name(name)}' for name in features)})"
    ).cast("array<string>")


def field_columns(schema: FeatureSchema = WINE_FEATURES) -> list[Column]:
    """Flatten ``members`` into one column per feature, plus ``processing_time``."""
    return [
        *(
            F.expr(f"members.measures[{i}] AS {name}")
            for i, name in enumerate(schema.measures)
        ),
        *(
            F.expr(f"members.numbers[{i}] AS {name}")
            for i, name in enumerate(schema.numbers)
        ),
        parse_timestamp(F.col("members.stamp")).alias("processing_time"),
    ]


def decode_leniently(records: DataFrame) -> DataFrame:
    """Decode every record, valid or not. An invalid field becomes null or raw text without affecting the others."""
    has_nested = F.col("cells").isNotNull() & F.exists(
        feature_cells(MEASURES), is_nested
    )
    decoded = with_parsed_fields(records).select(
        *RECORD_ID,
        key_text().alias("event_key"),
        "members",
        F.when(has_nested, value_text()).alias("nested"),
    )
    with_raw_json = decoded.withColumn(
        "nested", extract_raw_nested_json(F.col("nested"), MEASURE_FIELDS)
    )
    merged_fields = F.col("members").withField(
        "measures", F.zip_with("nested", "members.measures", F.nvl)
    )
    merged = with_raw_json.withColumn(
        "members",
        F.when(F.isnotnull("nested"), merged_fields).otherwise(F.col("members")),
    )
    return merged.select(*RECORD_ID, "event_key", *field_columns())


def count_json_fields(records: DataFrame) -> DataFrame:
    """Count the top-level fields of all values that are JSON objects, including invalid events.

    Returns one row per ``member_name`` and ``json_type``, with ``record_count``, ``first_seen`` and
    ``last_seen``. Records are pre-aggregated by their full field list, so only the distinct lists
    are exploded.
    """

    def to_name_and_type(field: Column) -> Column:
        return F.struct(
            cell_text(field["key"]).alias("key"),
            cell_type(field["value"]).alias("value"),
        )

    parsed_fields = F.when(
        ~F.col("is_usual"), F.transform(parse_members(value_text()), to_name_and_type)
    )
    schema_counts = (
        records.withColumn("is_usual", _is_canonical_event())
        .select("is_usual", parsed_fields.alias("members"), "record_ts")
        .groupBy("is_usual", "members")
        .agg(
            F.count("*").alias("size"),
            F.min("record_ts").alias("since"),
            F.max("record_ts").alias("until"),
        )
    )
    field_types = {
        **dict.fromkeys((*MEASURE_FIELDS, TIMESTAMP_FIELD), "string"),
        "is_red": "number",
    }
    canonical_fields = F.map_entries(
        F.map_from_arrays(F.lit(list(field_types)), F.lit(list(field_types.values())))
    )
    fields = F.when(F.col("is_usual"), canonical_fields).otherwise(
        deduplicate_members(F.col("members"))
    )
    return (
        schema_counts.select(
            F.inline(fields).alias("member_name", "json_type"), "size", "since", "until"
        )
        .groupBy("member_name", "json_type")
        .agg(
            F.sum("size").alias("record_count"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
    )
