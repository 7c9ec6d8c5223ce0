"""Column expressions and DataFrame transformations shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoreflow.llm.texts import CHUNK_BYTES, chunk_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tens of megabytes, assuming rows with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000

_MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_ROWS = 100

TextFunction = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitized_text()).alias("text_hash"))


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid5(uuid.NAMESPACE_OID, prefix).hex}"


def with_text_columns(
    docs: DataFrame, func: TextFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of non-null texts.

    Only the text is sent to Python, and only once, regardless of downstream filters or projections.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in chunk_slices(texts, chunk_bytes):
            outputs = func(texts[row_slice])
            columns = [pa.array(outputs[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    result_col = temp_column_name("result")
    # Mark the UDF nondeterministic so Spark doesn't duplicate the call in every filter on its result.
    text_udf = F.arrow_udf(compute_columns, result_type).asNondeterministic()
    with_result = docs.withColumn(result_col, text_udf(sanitized_text()))
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialized, narrow ``df`` and hint a broadcast join if it is small, else a sort-merge join."""
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def skew_aware_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key with that key's row count in ``key_rows``.

    Both inputs should be materialized. Hot keys account for a large share of the rows, so there can
    only be a few. They are broadcast, which keeps them out of the sort-merge join's tasks.
    """
    total_rows = lookup.agg(F.sum("key_rows")).first()[0] or 0
    is_hot_key = F.col("key_rows") > max(total_rows // _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
    hot_lookup = F.broadcast(lookup.where(is_hot_key))
    non_hot_joined = df.join(hot_lookup, key, "left_anti").join(
        lookup.where(~is_hot_key).hint("merge"), key
    )
    return df.join(hot_lookup, key).unionByName(non_hot_joined).drop("key_rows")


def bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``total_size``, with at least one per shuffle partition."""
    return max(
        -(-total_size // bucket_size),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
