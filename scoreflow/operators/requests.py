"""Batch rows into JSON scoring requests, and parse logged requests and responses.

A request in *split* format is ``{"index":[...],"columns":[...],"data":[[...],...]}``, and its
response is ``{"predictions":[...]}`` with one entry per data row, in order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.json_cells import (
    all_strings,
    all_boolean_like,
    cell_number,
    cell_text,
    is_truthy_cell,
    parse_object,
    index_of_string,
)
from scoreflow.functions.numbers import finite_or_null, floor_divide
from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.wine import FEATURES, JSON_NAMES, MEASURES

MAX_REQUEST_ROWS = 500

_KEEP_NULLS = {"ignoreNullFields": "false"}


def sample_cells() -> list[Column]:
    """Return a stored sample's feature columns: the measures unchanged, and ``is_red`` (null unless finite)."""
    return [*map(F.col, MEASURES), finite_or_null("is_red").alias("is_red")]


def sample_json_array() -> Column:
    """Serialize :func:`sample_cells` as one JSON array, built from two because Spark arrays can't mix types."""
    measures_json = F.to_json(F.array(*MEASURES))
    flag_json = F.to_json(F.array(finite_or_null("is_red")))
    return F.concat_ws(
        ",", F.rtrim(measures_json, F.lit("]")), F.ltrim(flag_json, F.lit("["))
    ).alias("line")


def group_into_requests(
    df: DataFrame,
    id_col: str,
    columns: Sequence[Column],
    max_rows: int = MAX_REQUEST_ROWS,
) -> DataFrame:
    """Group rows by ``request_id`` (their id floor-divided by ``max_rows``) into the sorted array ``rows``.

    ``id_col`` must be unique, since that is what bounds the request size. No global row numbering
    is needed, and the batching is deterministic.
    """
    if max_rows < 1:
        raise ValueError("a request must be allowed at least one row")
    grouped = df.groupBy(floor_divide(id_col, max_rows).alias("request_id"))
    return grouped.agg(
        F.sort_array(F.collect_list(F.struct(id_col, *columns))).alias("rows")
    )


def split_payload() -> Column:
    """Build the split-format payload for a request whose ``rows`` each have a JSON ``line``."""
    columns_json = json.dumps(list(JSON_NAMES.values()), separators=(",", ":"))
    return F.concat(
        F.lit('{"index":'),
        F.expr("to_json(sequence(0, size(rows) - 1))"),
        F.lit(f',"columns":{columns_json},"data":['),
        F.array_join("rows.line", ","),
        F.lit("]}"),
    )


def matrix_payload() -> Column:
    """Build ``{"inputs":[[...],...]}`` for a request whose ``rows`` each have a JSON ``line``."""
    return F.concat(F.lit('{"inputs":['), F.array_join("rows.line", ","), F.lit("]}"))


def columns_payload() -> Column:
    """Build ``{"inputs":{"name":[...],...}}`` for a request whose ``rows`` each have the feature fields."""
    feature_arrays = [
        F.col(f"rows.{name}").alias(JSON_NAMES[name]) for name in FEATURES
    ]
    return F.to_json(F.struct(F.struct(*feature_arrays).alias("inputs")), _KEEP_NULLS)


def _parse_predictions(response: Column) -> Column:
    return parse_object(response, {"predictions": "array<string>"})["predictions"]


def parse_requests(calls: DataFrame) -> DataFrame:
    """Parse each call's ``request_body`` into a ``request`` struct with ``columns`` and ``data``.

    ``request_rows`` is the number of data rows if the request is *well-formed*: a JSON object whose
    ``columns`` is an array of strings and whose ``data`` is an array of arrays. Otherwise it is null.
    """
    request = parse_object(
        F.col("request_body"),
        {"columns": "array<string>", "data": "array<array<string>>"},
    )
    is_well_formed = all_strings(F.col("request.columns")) & F.forall(
        "request.data", F.isnotnull
    )
    parsed = calls.withColumn("request", with_pushdown_barrier(request))
    return parsed.withColumn(
        "request_rows", F.when(is_well_formed, F.array_size("request.data"))
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Parse requests and responses, and record the first failed validation check in ``reason``.

    A call with a null ``reason`` is *answered*: its ``predictions`` has one entry per data row.
    """
    predictions = with_pushdown_barrier(_parse_predictions(F.col("response_body")))
    parsed = parse_requests(calls).withColumn("predictions", predictions)
    reason = (
        F.when(F.col("request_rows").isNull(), "bad_request")
        .when(F.col("status_code").isNull(), "no_response")
        .when(F.col("status_code") != 200, "error_status")
        .when(F.col("request_rows") != F.array_size("predictions"), "length_mismatch")
        .when(~all_boolean_like(F.col("predictions")), "bad_response")
    )
    return parsed.withColumns(
        {"response_rows": F.array_size("predictions"), "reason": reason}
    )


def _explode_data_rows(
    calls: DataFrame, entries: Column, column_names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode ``entries``, an array of structs with a ``data`` field, into ``row_pos`` and ``entry``.

    The ``cells`` and ``texts`` arrays follow ``column_names``, regardless of the request's column order.
    """
    column_indices = F.transform(
        F.lit(list(column_names)),
        lambda name: index_of_string(F.col("request.columns"), name),
    )
    return (
        calls.withColumn("places", column_indices)
        .select(*keep, "places", F.posexplode(entries).alias("row_pos", "entry"))
        .withColumn(
            "cells", F.transform("places", lambda index: F.get("entry.data", index))
        )
        .withColumn("texts", F.transform("cells", cell_text))
    )


def _text_columns(column_names: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"texts[{i}] AS `{name.lower()}`") for i, name in enumerate(column_names)
    ]


def explode_requests(
    calls: DataFrame, column_names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode well-formed requests from :func:`parse_requests` or :func:`validate_calls` into their data rows.

    Each row has the ``keep`` columns, ``row_pos``, a string value for each of ``column_names``, and
    ``lacks_column``, which is true if the request is missing any of those columns.
    """
    exploded = _explode_data_rows(
        calls.where("request_rows IS NOT NULL"),
        F.arrays_zip("request.data"),
        column_names,
        keep,
    )
    lacks_column = F.array_contains("places", -1).alias("lacks_column")
    return exploded.select(*keep, "row_pos", *_text_columns(column_names), lacks_column)


def explode_answered_calls(calls: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode answered calls into their data rows, dropping all other calls.

    Each row has the ``keep`` columns, ``row_pos``, each feature as a string, ``is_red_number`` (null
    unless ``is_red`` is a JSON number), and ``said_yes``, the prediction at the same position.
    """
    answered = validate_calls(calls).where("reason IS NULL")
    exploded = _explode_data_rows(
        answered,
        F.arrays_zip("request.data", "predictions"),
        list(JSON_NAMES.values()),
        keep,
    )
    return exploded.select(
        *keep,
        "row_pos",
        *_text_columns(FEATURES),
        cell_number(F.col("cells")[FEATURES.index("is_red")]).alias("is_red_number"),
        is_truthy_cell(F.col("entry.predictions")).alias("said_yes"),
    )
