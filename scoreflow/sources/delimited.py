"""Read delimited files with a header row into string columns.

Spark's CSV reader treats a tab-only line as blank, treats a lone CR as a line ending, and fails on
lines with too many fields. Files are therefore scanned once as text and then split into fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scoreflow.functions.once import with_pushdown_barrier


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    return df.toDF(*(name.replace(" ", "_").lower() for name in df.columns))


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split; relies on tasks reading their splits sequentially."""
    previous_split_id = None
    for batch in filter(len, batches):
        split_ids = batch["split"].to_numpy()
        is_split_start = np.append(
            split_ids[0] != previous_split_id, split_ids[1:] != split_ids[:-1]
        )
        previous_split_id = split_ids[-1]
        yield batch.select(["line", "file_name"]).filter(
            ~is_split_start | (batch["file_block_start"].to_numpy() > 0)
        )


def _fields(line: Column, separator: str, num_fields: int) -> Column:
    """Extract at least the first ``num_fields`` fields of a line, stripping enclosing quotes."""
    escaped_sep = re.escape(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(rf'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'),
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, escaped_sep, num_fields + 1)
    )


def read_delimited(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    separator: str,
) -> DataFrame:
    """Read the data rows of all files under ``path``, in batch or streaming mode, without a shuffle.

    Lines end with LF or CRLF. Empty and space-only lines are skipped, as is each file's header (its
    first remaining line). Fields are mapped by position and kept as untrimmed strings: empty or
    missing fields become null, and extra fields are dropped. Column names come from ``header``
    rather than being inferred, because any given file may be empty. A trailing ``file_name`` column
    holds each row's source file.
    """
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True).where(
        ~F.col("value").rlike(r"\A *\r?\z")
    )
    lines_df = lines_df.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_block_start",
        "_metadata.file_name",
    )
    data_df = lines_df.mapInArrow(_drop_headers, "line string, file_name string")
    parsed_df = data_df.select(
        with_pushdown_barrier(_fields(F.col("line"), separator, len(header))).alias(
            "fields"
        ),
        "file_name",
    )
    columns = [
        F.expr(f"nullif(get(fields, {index}), '')").alias(name)
        for index, name in enumerate(header)
    ]
    return normalize_columns(parsed_df.select(*columns, "file_name"))
