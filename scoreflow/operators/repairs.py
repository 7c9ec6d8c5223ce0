"""Repairs for known producer bugs, as expressions that map a record's raw bytes to corrected bytes.

Each repair passes unaffected values through unchanged, including nulls and invalid UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreflow.functions.json_cells import (
    cell_to_json,
    cell_text,
    to_json_string,
    parse_members,
    parse_string,
)

Repair = Callable[[Column], Column]


def _try_decode_utf8(value: Column) -> Column:
    return F.try_validate_utf8(value.cast("string"))


def _apply_with_bound_value(
    value: Column, function: Callable[[Column], Column]
) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often the function references it."""
    return F.transform(F.array(value), lambda x: function(x))[0]


def chain_repairs(*repairs: Repair) -> Repair:
    """Compose repairs so that each is applied once, in order, to the previous result."""
    return lambda value: reduce(_apply_with_bound_value, repairs, value)


def decode_once(value: Column) -> Column:
    """Undo double encoding by replacing a value that is a single JSON string with its content."""
    return F.coalesce(parse_string(_try_decode_utf8(value)).cast("binary"), value)


def rename_json_field(old_name: str, new_name: str) -> Repair:
    """Return a repair that renames a top-level JSON field, unless ``new_name`` already exists at that level."""

    def serialize_field(field: Column) -> Column:
        name = cell_text(field["key"])
        return F.concat(
            to_json_string(F.when(name == old_name, new_name).otherwise(name)),
            F.lit(":"),
            cell_to_json(field["value"]),
        )

    def rewrite_object(fields: Column) -> Column:
        names = F.transform(fields["key"], cell_text)
        json_text = F.concat(
            F.lit("{"),
            F.array_join(F.transform(fields, serialize_field), ","),
            F.lit("}"),
        )
        return F.when(
            F.array_contains(names, old_name) & ~F.array_contains(names, new_name),
            json_text.cast("binary"),
        )

    return lambda value: F.coalesce(
        _apply_with_bound_value(parse_members(_try_decode_utf8(value)), rewrite_object),
        value,
    )


DEFAULT_REPAIRS = chain_repairs(decode_once, rename_json_field("ph", "pH"))
