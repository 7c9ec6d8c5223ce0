"""Convert wine samples stored as strings into numeric features and labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.features import WINE_FEATURES, FeatureSchema
from scoreflow.functions.numbers import all_finite, parse_numeric_struct, parse_int
from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.sources.tables import read_table
from scoreflow.wine import FEATURES, GOOD_QUALITY, IS_RED

SAMPLE_KEY = ("colour", "sample_id")


def union_by_name(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each row's key from ``sources`` in ``source_col``.

    Missing columns are filled with nulls, and duplicate rows are preserved.
    """
    tagged = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def with_colour_flag(samples: DataFrame, colour: str) -> DataFrame:
    """Add the ``is_red`` feature to samples of a single colour."""
    return samples.withColumn("is_red", F.lit(IS_RED[colour]))


def union_colours(samples_by_colour: Mapping[str, DataFrame]) -> DataFrame:
    """Union white and red samples, adding ``colour`` and ``is_red``."""
    flagged = {
        colour: with_colour_flag(df, colour) for colour, df in samples_by_colour.items()
    }
    return union_by_name(flagged, "colour")


def read_wine_samples(spark: SparkSession, source: str) -> DataFrame:
    """Read and union the source's ``white_wine`` and ``red_wine`` tables, leaving their strings unparsed."""
    return union_colours(
        {colour: read_table(spark, source, f"{colour}_wine") for colour in IS_RED}
    )


def with_features(
    samples: DataFrame, schema: FeatureSchema = WINE_FEATURES
) -> DataFrame:
    """Add the ``complete`` flag and ``features``, a struct of doubles that is null for incomplete samples.

    The original string columns are unchanged.
    """
    return (
        samples.withColumn(
            "features",
            with_pushdown_barrier(parse_numeric_struct(schema.names, schema.measures)),
        )
        .withColumn(
            "complete", all_finite([f"features.{name}" for name in schema.names])
        )
        .withColumn("features", F.when(F.col("complete"), F.col("features")))
    )


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Return the complete samples with their ``features``."""
    return with_features(samples).where("complete").drop("complete")


def filter_incomplete_samples(samples: DataFrame) -> DataFrame:
    """Return, unchanged, the samples that can't be scored because a feature is missing or invalid."""
    return with_features(samples).where("NOT complete").select(samples.columns)


def with_labels(samples: DataFrame, quality_threshold: int = GOOD_QUALITY) -> DataFrame:
    """Add ``features``, ``label`` (quality at or above the threshold) and ``graded`` (complete and labelled)."""
    labelled = with_features(samples).withColumn(
        "label", parse_int("quality") >= quality_threshold
    )
    return labelled.withColumn("graded", F.expr("complete AND label IS NOT NULL")).drop(
        "complete"
    )


def filter_labelled_samples(samples: DataFrame) -> DataFrame:
    """Return the complete, labelled samples, with ``features`` and ``label`` replacing the raw columns."""
    return with_labels(samples).where("graded").drop(*FEATURES, "quality", "graded")


def filter_unlabelled_samples(samples: DataFrame) -> DataFrame:
    """Return, unchanged, the samples that lack the label or complete features needed for training."""
    return with_labels(samples).where("NOT graded").select(samples.columns)
