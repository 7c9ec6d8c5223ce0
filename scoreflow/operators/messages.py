"""Serialize rows to and from topic messages, each with a key and a JSON object value."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from scoreflow.features import member_name
from scoreflow.functions.labels import random_key
from scoreflow.functions.times import epoch_to_timestamp
from scoreflow.wine import TIMESTAMP_FIELD

_EVENT_FORMAT = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
_LOSSLESS_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_events(df: DataFrame, fields: Sequence[str], run_time: float) -> DataFrame:
    """Encode each row as a message with a new random key and ``fields`` as a JSON object.

    Null fields are omitted. The last field, ``processingTime``, is set from ``run_time``, given in
    epoch seconds.
    """
    json_columns = [F.col(name).alias(member_name(name)) for name in fields]
    event = F.struct(*json_columns, epoch_to_timestamp(run_time).alias(TIMESTAMP_FIELD))
    return df.select(
        random_key().alias("key"), F.to_json(event, _EVENT_FORMAT).alias("value")
    )


def encode_rows(df: DataFrame, key: Column) -> DataFrame:
    """Encode each row of any table as a message that round-trips through :func:`decode_rows`."""
    return df.select(
        key.alias("key"), F.to_json(F.struct("*"), _LOSSLESS_FORMAT).alias("value")
    )


def decode_rows(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Decode records from a trusted producer into ``event_key`` followed by the columns of ``schema``."""
    row = F.from_json(F.col("record_value").cast("string"), schema, _LOSSLESS_FORMAT)
    return records.select(key_text().alias("event_key"), row.alias("row")).select(
        "event_key", "row.*"
    )


def parse_row(schema: StructType) -> Column:
    """Parse the record value into a struct, or null unless it is a single JSON object matching ``schema``.

    ``from_json`` ignores trailing content after an object. To detect it, the value is wrapped in an
    array and followed by a sentinel object with a random field name that no producer can know. The
    sentinel must be parsed as the second of two elements.
    """
    sentinel_field = f"closed_{uuid.uuid4().hex}"
    items_type = ArrayType(
        StructType([*schema, StructField(sentinel_field, BooleanType())])
    )
    wrapped = F.from_json(
        F.concat(
            F.lit('{"items":['), value_text(), F.lit(f',{{"{sentinel_field}":true}}]}}')
        ),
        StructType().add("items", items_type).add("fault", "string"),
        {
            **_LOSSLESS_FORMAT,
            "allowSingleQuotes": "false",
            "columnNameOfCorruptRecord": "fault",
        },
    )

    def extract_row(parsed: Column) -> Column:
        first = F.get(parsed["items"], 0)
        second = F.get(parsed["items"], 1)
        is_valid = parsed["fault"].isNull() & first.isNotNull() & second[sentinel_field]
        return F.when(
            is_valid, F.struct(*(first[name].alias(name) for name in schema.names))
        )

    return F.transform(F.array(wrapped), extract_row)[0]


def key_text() -> Column:
    """Return the record key as a string."""
    return F.col("record_key").cast("string")


def value_text() -> Column:
    """Return the record value as a string, or null if it isn't valid UTF-8."""
    return F.try_validate_utf8(F.col("record_value").cast("string"))
