"""Jobs that prepare numeric training data from labelled and unlabelled sample tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.numbers import parse_double, parse_int
from scoreflow.models.signature import WINE_SIGNATURE
from scoreflow.operators.ordering import unpivot_columns
from scoreflow.operators.samples import (
    SAMPLE_KEY,
    filter_labelled_samples,
    filter_incomplete_samples,
    union_by_name,
    read_wine_samples,
    filter_unlabelled_samples,
    with_colour_flag,
)
from scoreflow.operators.splits import TEST_SEED, exact_holdout, hash_holdout
from scoreflow.partitioning import coalesce_scan
from scoreflow.session import reliable_checkpoint
from scoreflow.sources.tables import read_table
from scoreflow.wine import FEATURES, IS_RED, MEASURES
from scoreflow.workspace import Workspace

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def union_sources_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Union the raw white, red and inference samples, tagging each row with its ``source_table``."""
    tables = {
        f"{colour}_wine": with_colour_flag(
            read_table(spark, source, f"{colour}_wine"), colour
        )
        for colour in IS_RED
    }
    tables["inference_samples"] = read_table(spark, source, "inference_samples")
    union_df = union_by_name(tables, "source_table")
    return union_df.select("source_table", "sample_id", *FEATURES, "quality")


def cast_sample_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cast the inference samples' features to numeric types and count ``bad_values`` per sample.

    Invalid values become null. Samples with any invalid value are also written to
    ``inference_samples_quarantine`` with their raw strings.
    """
    samples = read_table(spark, source, "inference_samples")
    quarantine = Workspace.open(spark, target).table("inference_samples").quarantine
    quarantine.replace(filter_incomplete_samples(samples))
    null_count_expr = " + ".join(f"int(features.{name} IS NULL)" for name in FEATURES)
    typed_df = WINE_SIGNATURE.enforce(samples)
    return typed_df.selectExpr(
        "sample_id", "features.*", f"{null_count_expr} AS bad_values"
    )


def rejected_training_values(spark: SparkSession, source: str) -> DataFrame:
    """List every invalid value that excludes a sample from training, so the lab can correct it."""
    unpivoted_df = filter_unlabelled_samples(read_wine_samples(spark, source)).unpivot(
        list(SAMPLE_KEY), [*MEASURES, "quality"], "column_name", "raw_value"
    )
    is_quality = F.col("column_name") == "quality"
    reason = (
        F.when(F.expr("raw_value IS NULL OR trim(raw_value) = ''"), "missing")
        .when(is_quality & parse_int("raw_value").isNull(), "not_whole")
        .when(~is_quality & parse_double("raw_value").isNull(), "not_numeric")
    )
    return unpivoted_df.withColumn("reason", reason).where("reason IS NOT NULL")


def write_training_set(samples: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the labelled ``samples`` to the numeric ``training_set`` table and return its rows.

    The remaining samples are written to ``training_set_quarantine`` with their raw strings.
    """
    table = workspace.table("training_set")
    labelled_df = filter_labelled_samples(samples)
    table.replace(
        labelled_df.select(
            *labelled_df.drop("features", "label").columns, "features.*", "label"
        )
    )
    table.quarantine.replace(filter_unlabelled_samples(samples))
    return table.read()


def build_training_set(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Combine white and red samples into the labelled, numeric table ``training_set``."""
    return write_training_set(
        read_wine_samples(spark, source), Workspace.open(spark, target)
    )


def _assign_splits(labelled_df: DataFrame, held_out: Column) -> DataFrame:
    return labelled_df.select(
        *SAMPLE_KEY, "label", F.when(held_out, "test").otherwise("train").alias("split")
    )


def split_train_test(
    spark: SparkSession, source: str, seed: int = TEST_SEED
) -> DataFrame:
    """Hold out exactly 20% of the labelled samples using a reproducible random split."""
    # Sampling takes several passes, so checkpoint just the keys and labels to avoid reparsing the strings.
    labelled_df = reliable_checkpoint(
        filter_labelled_samples(read_wine_samples(spark, source)).select(
            *SAMPLE_KEY, "label"
        )
    )
    return _assign_splits(labelled_df, exact_holdout(labelled_df, SAMPLE_KEY, seed))


def split_by_stable_key(spark: SparkSession, source: str) -> DataFrame:
    """Hold out about 20% of the labelled samples by key hash, so assignments stay stable as tables grow."""
    return _assign_splits(
        filter_labelled_samples(read_wine_samples(spark, source)),
        hash_holdout(SAMPLE_KEY),
    )


def feature_quantiles(spark: SparkSession, source: str, parts: int = 32) -> DataFrame:
    """Approximate, in one pass, the quantiles that split each measure into ``parts`` equal-frequency bins."""
    labelled_df = coalesce_scan(
        filter_labelled_samples(read_wine_samples(spark, source))
    )
    quantiles = F.percentile_approx(
        "value", [cut_no / parts for cut_no in range(1, parts)], _QUANTILE_ACCURACY
    )
    return (
        unpivot_columns(labelled_df, [f"features.{name}" for name in MEASURES])
        .groupBy("column_no")
        .agg(F.count("*").alias("value_count"), quantiles.alias("cuts"))
        .withColumn("feature_name", F.lit(list(MEASURES))[F.col("column_no")])
        .selectExpr("*", "posexplode(cuts) AS (place, cut_value)")
        .selectExpr("feature_name", "place + 1 AS cut_no", "value_count", "cut_value")
    )


JOBS = (
    union_sources_by_name,
    cast_sample_features,
    rejected_training_values,
    build_training_set,
    split_train_test,
    split_by_stable_key,
    feature_quantiles,
)
