"""Batch and incremental ingestion of the labs' CSV files into tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.operators.samples import (
    filter_labelled_samples,
    union_by_name,
    union_colours,
    filter_unlabelled_samples,
    with_colour_flag,
)
from scoreflow.session import cached
from scoreflow.sources.delimited import read_delimited
from scoreflow.sources.tables import file_stream_reader
from scoreflow.streaming.batches import BatchTable, drain_in_batches
from scoreflow.wine import CSV_HEADER, CSV_SEPARATOR
from scoreflow.workspace import Workspace


def load_deliveries(
    spark: SparkSession, white_folder: str, red_folder: str, target: str | None = None
) -> DataFrame:
    """Load all delivered files into the ``white`` and ``red`` tables, with every column as a string.

    The unlabelled ``inference_test`` table holds the white wine rows without ``quality``. All three
    tables are overwritten. Returns their union with a ``table_name`` column.
    """
    workspace = Workspace.open(spark, target)
    for colour, folder in {"white": white_folder, "red": red_folder}.items():
        raw_rows = read_delimited(spark.read, folder, CSV_HEADER, CSV_SEPARATOR)
        workspace.table(colour).replace(raw_rows.drop("file_name"))
    unlabelled = with_colour_flag(workspace.table("white").read(), "white").drop(
        "quality"
    )
    workspace.table("inference_test").overwrite(unlabelled)
    dfs_by_table = {
        name: workspace.table(name).read()
        for name in ("white", "red", "inference_test")
    }
    return union_by_name(dfs_by_table, "table_name")


def _read_delivered_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    raw_stream = union_colours(
        {
            colour: read_delimited(
                file_stream_reader(spark), folder, CSV_HEADER, CSV_SEPARATOR
            )
            for colour, folder in folders.items()
        }
    )
    file_id = F.regexp_extract("file_name", r"^-?\d+", 0).try_cast("bigint")
    return raw_stream.withColumn("file_id", file_id)


def follow_deliveries(
    spark: SparkSession, white_folder: str, red_folder: str, target: str | None = None
) -> DataFrame:
    """Append labelled rows from new files to ``delivered_samples``, ingesting each file exactly once.

    Rows have numeric features, the label and a ``file_id`` parsed from the file name's numeric prefix.
    All other data rows go to ``delivered_samples_quarantine`` as strings. Returns the samples table.
    """
    workspace = Workspace.open(spark, target)
    table = workspace.table("delivered_samples")
    checkpoint = workspace.checkpoint("deliveries")
    raw_stream = _read_delivered_lines(
        spark, {"white": white_folder, "red": red_folder}
    )

    def select_labelled(df: DataFrame) -> DataFrame:
        return filter_labelled_samples(df).select("file_id", "features.*", "label")

    samples_sink = BatchTable.open(
        table, select_labelled(raw_stream).schema, checkpoint
    )
    quarantine_sink = BatchTable.open(table.quarantine, raw_stream.schema, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with cached(batch_df):
            written = samples_sink.append(select_labelled(batch_df), batch_id)
            return written | quarantine_sink.append(
                filter_unlabelled_samples(batch_df), batch_id
            )

    drain_in_batches(raw_stream, write_batch, f"load into {table.name}", checkpoint)
    return table.read().drop("batch_id")


JOBS = (load_deliveries, follow_deliveries)
