"""Reports that evaluate registered models on labelled samples, compare versions and explain predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.labels import to_yes_no
from scoreflow.functions.numbers import logistic
from scoreflow.functions.once import with_pushdown_barrier
from scoreflow.models.registry import Registry, evaluate_versions, version_number
from scoreflow.models.shapley import Explainer
from scoreflow.operators.events import valid_events
from scoreflow.operators.metrics import (
    approximate_auc,
    calibration,
    confusion_metrics,
    exact_auc,
    compute_staged_losses,
    threshold_curve,
)
from scoreflow.operators.samples import (
    filter_complete_samples,
    filter_labelled_samples,
    read_wine_samples,
)
from scoreflow.operators.scoring import margin, margins, with_margin_per_model
from scoreflow.partitioning import repartition_if_few_splits
from scoreflow.session import create_local_df
from scoreflow.sources.tables import read_table
from scoreflow.sources.topics import RECORD_ID, source_topic
from scoreflow.wine import FEATURES, IS_RED, MODEL_NAME


def _read_labelled_samples(spark: SparkSession, source: str) -> DataFrame:
    return filter_labelled_samples(read_wine_samples(spark, source))


def _score_with_latest_model(
    spark: SparkSession, source: str, model_name: str
) -> DataFrame:
    model = Registry.of(spark, source).latest(model_name).model
    return _read_labelled_samples(spark, source).withColumn("margin", margin(model))


def model_auc_exact(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute the latest model's exact ROC AUC on the labelled samples, overall and per colour."""
    scored = _score_with_latest_model(spark, source, model_name)
    segmented = scored.withColumn("segment", F.explode(F.array(F.lit("all"), "colour")))
    segments = create_local_df(
        spark, [{"segment": name} for name in ("all", *IS_RED)], "segment string"
    )
    metrics = segments.join(exact_auc(segmented, "segment"), "segment", "left")
    return metrics.fillna(0, ["positives", "negatives"])


def model_auc_approx(
    spark: SparkSession, source: str, tolerance: float = 0.005
) -> DataFrame:
    """Approximate the ROC AUC of every registered model, with relative error at most ``tolerance``."""
    labelled = _read_labelled_samples(spark, source)
    metrics = evaluate_versions(
        read_table(spark, source, "model_versions"),
        lambda models: approximate_auc(
            with_margin_per_model(labelled, models), "model_no", tolerance
        ),
    )
    return metrics.withColumn("model_version", version_number()).fillna(
        0, ["positives", "negatives"]
    )


def roc_and_precision_curve(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute the latest model's full ROC and precision-recall curves for threshold selection."""
    return threshold_curve(_score_with_latest_model(spark, source, model_name))


def probability_calibration(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME, bands: int = 10
) -> DataFrame:
    """Measure the latest model's calibration across ``bands`` probability bins."""
    return calibration(_score_with_latest_model(spark, source, model_name), bands)


def classification_metrics(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute the confusion matrix, derived metrics and log loss for every version of a model."""
    labelled = _read_labelled_samples(spark, source)
    metrics = evaluate_versions(
        Registry.of(spark, source).versions(model_name),
        lambda models: confusion_metrics(
            with_margin_per_model(labelled, models), "model_no"
        ),
    )
    count_cols = [
        "true_positives",
        "false_positives",
        "true_negatives",
        "false_negatives",
    ]
    return (
        metrics.drop("model_name")
        .withColumn("model_version", version_number())
        .fillna(0, count_cols)
    )


def boosting_stage_loss(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute the latest model's loss at each boosting stage, to help choose how many trees to serve."""
    return compute_staged_losses(
        _read_labelled_samples(spark, source),
        Registry.of(spark, source).latest(model_name).model,
    )


def compare_model_versions(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Return the topic events for which the two latest model versions predict different classes."""
    latest_versions = Registry.of(spark, source).newest(model_name, 2)
    scored = valid_events(source_topic(spark, source).read()).withColumn(
        "margins",
        with_pushdown_barrier(
            margins([latest_versions[0].model, latest_versions[-1].model])
        ),
    )
    new_margin = F.col("margins")[0]
    old_margin = F.col("margins")[1]
    return scored.where((new_margin > 0) != (old_margin > 0)).select(
        *RECORD_ID,
        logistic(old_margin).alias("old_probability"),
        logistic(new_margin).alias("new_probability"),
        to_yes_no(new_margin > 0).alias("new_prediction"),
    )


def explain_predictions(
    spark: SparkSession, source: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Compute feature contributions to the latest model's margin for every complete inference sample.

    The labelled samples are the background dataset, and ``base_margin`` is their mean margin. Each
    feature column holds an exact Shapley value; these plus ``base_margin`` sum to the sample's
    ``margin``. Returns an empty DataFrame if there are no labelled samples.
    """
    model = Registry.of(spark, source).latest(model_name).model
    samples = filter_complete_samples(
        repartition_if_few_splits(
            read_table(spark, source, "inference_samples"), "sample_id"
        )
    )
    explainer = Explainer.fit(model, _read_labelled_samples(spark, source))
    if explainer is None:
        return samples.limit(0).selectExpr(
            "sample_id", "0D AS base_margin", "features.*", "0D AS margin"
        )
    explained = samples.withColumns(
        {"shares": explainer.contributions(FEATURES), "margin": margin(model)}
    )
    return explained.select(
        "sample_id",
        F.lit(explainer.base_margin).alias("base_margin"),
        "shares.*",
        "margin",
    )


JOBS = (
    model_auc_exact,
    model_auc_approx,
    roc_and_precision_curve,
    probability_calibration,
    classification_metrics,
    boosting_stage_loss,
    compare_model_versions,
    explain_predictions,
)
