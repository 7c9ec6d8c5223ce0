"""Helpers for tuning the partition count when a scan's input splits don't suit the workload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoreflow.sources import files

# Approximate minimum Parquet input size whose JSON payload justifies a separate task.
_MIN_TASK_BYTES = 128 << 10
_MAX_MERGED_SPLITS = 16


def repartition_if_few_splits(
    df: DataFrame, *key_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key_cols`` if the input has so few splits that most cores would be idle.

    Spark already creates one split per core once the files reach a few megabytes per core, so only
    small inputs that are cheap to shuffle are repartitioned. For a streaming DataFrame, pass a
    batch scan of the same files as ``scan``.
    """
    scan = df if scan is None else scan
    spark = scan.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = scan.rdd.getNumPartitions()
    if 2 * num_splits > num_cores:
        return df
    num_partitions = min(
        num_cores,
        sum(files.size(spark, uri) for uri in scan.inputFiles()) // _MIN_TASK_BYTES,
    )
    return (
        df.repartition(num_partitions, *key_cols) if num_partitions > num_splits else df
    )


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a large scan's partitions, without a shuffle, before a sketch aggregation.

    Each task emits one sketch per group, and a single task then merges all of a group's sketches,
    so coalescing leaves fewer to merge. Splits per task are capped, even if the cluster starts small.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = -(-df.rdd.getNumPartitions() // _MAX_MERGED_SPLITS)
    return df.coalesce(
        max(
            2 * spark.sparkContext.defaultParallelism,
            shuffle_partitions,
            min_partitions,
        )
    )
