"""Strict JSON parsing on top of ``from_json`` that preserves value types and number formatting.

On its own, ``from_json`` ignores trailing text, cannot distinguish ``"7"`` from ``7`` in a string
field, and rewrites ``7.40`` as ``7.4``. A single ``regexp_replace`` therefore adds type markers first:

=========  ============  ===========
input      marked        cell
=========  ============  ===========
``"7"``    ``":7"``      ``:7``
``7.40``   ``"7.40:"``   ``7.40:``
``true``   ``true``      ``true``
``[1]``    ``["1:"]``    ``["1:"]``
=========  ============  ===========

Adding markers never changes whether the input is valid JSON. A parsed value that still has its type
marker is called a *cell*; use the ``cell_*`` functions to read it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPE_MARKER = ":"
_STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# An unterminated string consumes the rest of the input, and a number used as a key is left unquoted,
# so both remain invalid JSON.
_UNMARKED_TOKEN_PATTERN = (
    rf'(?s)"({_STRING_CONTENT_PATTERN})"?+|({_NUMBER_PATTERN})(?!\s*+:)'
)
_MARKED_TOKEN_PATTERN = rf'("){_TYPE_MARKER}({_STRING_CONTENT_PATTERN}")|"({_NUMBER_PATTERN}){_TYPE_MARKER}"'
_SINGLE_STRING_PATTERN = rf'(?s)\A[ \t\r\n]*+"{_STRING_CONTENT_PATTERN}"[ \t\r\n]*+\z'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _parse_single_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON object.

    The input is wrapped in an array, followed by a sentinel object whose ``closed`` field ``schema`` must
    accept. Every input key is marked, so the second item has ``closed`` only if there is no trailing content.
    """
    marked = F.regexp_replace(text, _UNMARKED_TOKEN_PATTERN, f'"$2{_TYPE_MARKER}$1"')
    wrapped = F.from_json(
        F.concat(F.lit('{"items":['), marked, F.lit(',{"closed":"yes"}]}')),
        f"items array<{schema}>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["items"], 1)["closed"].isNotNull()
        return has_sentinel & parsed["fault"].isNull() & (F.size(parsed["items"]) == 2)

    return F.get(F.filter(F.array(wrapped), is_valid), 0)["items"][0]


def parse_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a single JSON object into a struct of cells, returning null for any other input.

    ``field_types`` maps each field to extract to ``string`` for one cell, ``array<string>`` for an
    array of cells, and so on. Keys are case-sensitive, and the last value of a duplicate key is used.
    A non-array value in an array field makes the whole result null.
    """

    def build_schema(prefix: str, sentinel: str) -> str:
        return f"struct<{', '.join(f'`{prefix}{name}` {dtype}' for name, dtype in field_types.items())}, `{sentinel}` string>"

    # Keep the always-null sentinel field: dropping it would repeat the parse for every other field.
    return _parse_single_object(
        text, build_schema(_TYPE_MARKER, sentinel="closed")
    ).cast(build_schema("", sentinel=_TYPE_MARKER))


def parse_members(text: Column) -> Column:
    """Return the ``key`` and ``value`` cells of a JSON object in order, including duplicate keys."""
    return F.map_entries(_parse_single_object(text, "map<string, string>"))


def parse_string(text: Column) -> Column:
    """Parse a single JSON string, returning null for any other input."""
    parsed_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(text.rlike(_SINGLE_STRING_PATTERN), F.get(parsed_array, 0))


def to_json_string(value: Column) -> Column:
    """Serialize a string as a JSON string literal."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def deduplicate_members(members: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence."""
    keys, count = members["key"], F.size(members)

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, count), member["key"])

    return F.when(F.size(F.array_distinct(keys)) == count, members).otherwise(
        F.filter(members, is_last_occurrence)
    )


def is_string(cell: Column) -> Column:
    return cell.startswith(_TYPE_MARKER)


def is_nested(cell: Column) -> Column:
    """Check whether the cell is an array or an object."""
    return F.substring(cell, 1, 1).isin("[", "{")


def cell_type(cell: Column) -> Column:
    """Return the cell's JSON type: string, number, boolean, null, object or array."""
    return (
        F.when(cell.isNull(), "null")
        .when(is_string(cell), "string")
        .when(cell.endswith(_TYPE_MARKER), "number")
        .when(cell.startswith("{"), "object")
        .when(cell.startswith("["), "array")
        .otherwise("boolean")
    )


def cell_text(cell: Column) -> Column:
    """Return a string's content, a number's original text, or compact JSON for any other value."""
    return (
        F.when(is_string(cell), F.substr(cell, F.lit(2)))
        .when(cell.endswith(_TYPE_MARKER), F.substring_index(cell, _TYPE_MARKER, 1))
        .otherwise(F.regexp_replace(cell, _MARKED_TOKEN_PATTERN, "$1$2$3"))
    )


def cell_to_json(cell: Column) -> Column:
    """Serialize the cell back to JSON, preserving the original number formatting."""
    return (
        F.when(cell.isNull(), "null")
        .when(is_string(cell), to_json_string(cell_text(cell)))
        .otherwise(cell_text(cell))
    )


def cell_number(cell: Column) -> Column:
    """Return the cell as a double if it is a JSON number; quoted numbers return null."""
    return F.when(
        cell.endswith(_TYPE_MARKER),
        F.substring_index(cell, _TYPE_MARKER, 1).try_cast("double"),
    )


def is_truthy_cell(cell: Column) -> Column:
    """Check whether the cell is ``true`` or a non-zero number."""
    return F.coalesce(cell_number(cell) != 0, cell.eqNullSafe("true"))


def all_strings(cells: Column) -> Column:
    """Check whether ``cells`` is an array containing only JSON strings."""
    return F.forall(cells, is_string).eqNullSafe(True)


def all_boolean_like(cells: Column) -> Column:
    """Check whether ``cells`` is an array containing only booleans, numbers and nulls."""
    return F.forall(
        cells, lambda cell: cell.isNull() | ~(is_string(cell) | is_nested(cell))
    ).eqNullSafe(True)


def index_of_string(cells: Column, value: Column) -> Column:
    """Return the zero-based index of the first cell equal to the string ``value``, or -1 if not found."""
    return (F.array_position(cells, F.concat(F.lit(_TYPE_MARKER), value)) - 1).cast(
        "int"
    )


def _parse_nested_members(text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to the raw text of its last value, if that is an array or object."""
    raw_values, depth, key, start = {}, 0, None, 0
    for token in re.finditer(
        rf'("{_STRING_CONTENT_PATTERN}")(\s*+:)?|([\[{{])|([\]}}])', text
    ):
        string, colon, open_bracket, close_bracket = token.groups()
        if depth == 1 and colon:
            raw_values.pop(key := json.loads(string), None)
        elif depth == 1 and open_bracket:
            start = token.start()
        elif depth == 2 and close_bracket:
            raw_values[key] = text[start : token.end()]
        depth += bool(open_bracket) - bool(close_bracket)
    return raw_values


def extract_raw_nested_json(text: Column, keys: Sequence[str]) -> Column:
    """Return the raw JSON value for each of the top-level ``keys``, or null unless it is an array or object.

    ``text`` must be a valid JSON object or null. It is parsed in a Python UDF, so pass null except
    for the few rows that need it.
    """

    @F.arrow_udf("array<string>")
    def extract_raw_values(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_index in np.flatnonzero(texts.is_valid()):
            results[row_index] = list(
                map(_parse_nested_members(texts[row_index].as_py()).get, keys)
            )
        return pa.array(results, pa.list_(pa.string()))

    return extract_raw_values(text)
