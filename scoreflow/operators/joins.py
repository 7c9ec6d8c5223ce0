"""Skew-safe joins of rows with their group aggregates; partitions stay balanced even with a hot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.session import reliable_checkpoint

# Each group is a key and a few numbers, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_GROUPS = 500_000


def _aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("group_rows"), *aggregates)


def _join_group_aggregates(
    df: DataFrame, groups_df: DataFrame, key: str, max_broadcast: int
) -> DataFrame:
    """Join ``df`` with group aggregates from :func:`_aggregate_by_key`.

    With at most ``max_broadcast`` groups, all are broadcast and ``df`` isn't shuffled. Otherwise only
    hot keys are broadcast: those with more than ``1 / max_broadcast`` of the rows, so there are at
    most ``max_broadcast`` of them. Only the rows with the remaining keys are shuffled.
    """
    groups_df = reliable_checkpoint(groups_df)
    group_count, row_count = groups_df.agg(F.count("*"), F.sum("group_rows")).first()
    aggregates_df = groups_df.drop("group_rows")
    if group_count <= max_broadcast:
        return df.join(F.broadcast(aggregates_df), key)
    hot_keys_df = F.broadcast(
        groups_df.where(F.col("group_rows") > row_count // max_broadcast).drop(
            "group_rows"
        )
    )
    return df.join(hot_keys_df, key).unionByName(
        df.join(hot_keys_df, key, "left_anti").join(aggregates_df, key)
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Add fixed-width per-group ``aggregates`` to each row; ``key`` must be non-null.

    A window function would give the same result, but would sort each entire group in a single task.
    """
    return _join_group_aggregates(
        df, _aggregate_by_key(df, key, *aggregates), key, max_broadcast
    )


def skew_safe_anti_join(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Return rows whose non-null ``key`` isn't in ``existing_df``, avoiding skew; its keys must be unique."""
    existing_keys_df = existing_df.select(key, F.lit(True).alias("is_known"))
    groups_df = _aggregate_by_key(df, key).join(existing_keys_df, key, "left")
    return (
        _join_group_aggregates(df, groups_df, key, max_broadcast)
        .where("is_known IS NULL")
        .select(df.columns)
    )
