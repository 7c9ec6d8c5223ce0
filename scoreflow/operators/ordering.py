"""Global running sums and exact quantiles that avoid a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreflow.session import reliable_checkpoint


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sum_columns: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add global running sums of bigint columns, in the total order given by ``order_by``.

    ``sum_columns`` maps each output column to the input column it sums. Returns the DataFrame with
    the new columns, and the grand total for each of them.

    The rows are range-partitioned and each partition is summed in its own task. Only the partition
    totals, one row per shuffle partition, are collected to compute each partition's offset.
    """
    # Range boundaries are sampled, so checkpoint to fix the partitioning before it is read twice.
    partitioned = reliable_checkpoint(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    sums = [F.sum(column).alias(name) for name, column in sum_columns.items()]
    partition_totals = {
        row.range_no: row
        for row in partitioned.groupBy("range_no").agg(*sums).collect()
    }
    partition_ids = range(max(partition_totals, default=-1) + 1)

    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums, totals = {}, {}
    for name, column in sum_columns.items():
        subtotals = (
            partition_totals[i][name] if i in partition_totals else 0
            for i in partition_ids
        )
        offsets = list(accumulate(subtotals, initial=0))
        offset = F.lit(np.array(offsets, np.int64))[F.col("range_no")]
        running_sums[name], totals[name] = (
            offset + F.sum(column).over(running_window),
            offsets[-1],
        )
    return partitioned.withColumns(running_sums).drop("range_no"), totals


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, in the total order given by ``order_by``."""
    numbered, _ = with_running_sums(
        df.withColumn("one", F.lit(1)), order_by, {output_col: "one"}
    )
    return numbered.drop("one")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_no`` and ``value``, retaining the ``keep`` columns."""
    return df.select(*keep, F.posexplode(F.array(*columns)).alias("column_no", "value"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, returning ``column_no``, ``value`` and ``copies``."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("copies"))
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compute exact quantiles that split each non-null numeric column into equal-frequency buckets.

    Returns one row per ``column_no`` and ``cut_no``, from 0 to ``num_buckets``. ``value`` is the value
    at ascending rank ``ceil(cut_no * n / num_buckets)``, so cut 0 is the minimum and the last cut is
    the maximum. ``rows_up_to`` counts the rows at or below it. Empty input produces no rows.
    """
    ranked, totals = with_running_sums(
        value_counts(df, columns), ["column_no", "value"], {"rank": "copies"}
    )
    row_count = max(totals["rank"] // len(columns), 1)
    ranked = ranked.withColumn("rows_up_to", F.expr(f"rank - column_no * {row_count}L"))
    first_cut = f"if(rows_up_to = copies, 0, (rows_up_to - copies) * {num_buckets} div {row_count} + 1)"
    last_cut = f"rows_up_to * {num_buckets} div {row_count}"
    return ranked.where(f"{first_cut} <= {last_cut}").selectExpr(
        "column_no",
        f"explode(sequence({first_cut}, {last_cut})) AS cut_no",
        "value",
        "rows_up_to",
    )
