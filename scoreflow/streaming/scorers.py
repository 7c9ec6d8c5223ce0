"""Scorers for a stream's valid events, backed by a model, a user-supplied function or requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from scoreflow.features import WINE_FEATURES, FeatureSchema
from scoreflow.functions.labels import to_yes_no
from scoreflow.models.registry import ModelVersion
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.events import check_events, check_rows
from scoreflow.operators.requests import MAX_REQUEST_ROWS
from scoreflow.operators.responders import Responder, score_by_requests
from scoreflow.operators.scoring import (
    BatchFunction,
    with_function_scores,
    with_predictions,
)
from scoreflow.sources.tables import SchemaMismatch
from scoreflow.sources.topics import RECORD_ID
from scoreflow.wine import PREDICTION_COLUMN


@dataclass(frozen=True)
class Scorer:
    """Maps each valid event to one row of the scored table.

    ``score`` receives ``partition_no``, ``record_offset``, ``features`` and the columns listed in
    ``needs``, which can be raw record columns or columns that ``check`` adds during decoding.
    By default, ``check`` adds the raw wine features and ``processing_time``.
    """

    score: Callable[[DataFrame], DataFrame]
    needs: Sequence[str] = ()
    check: Callable[[DataFrame], DataFrame] = check_events


def model_scorer(
    version: ModelVersion,
    carry: Sequence[str] | None = None,
    explain: bool = False,
    schema: FeatureSchema = WINE_FEATURES,
) -> Scorer:
    """Build a scorer that applies a registered model to events matching ``schema``.

    ``carry`` lists the passthrough columns and defaults to all features. With ``explain``, the
    output also includes ``model_version`` and ``probability``.
    """
    carry, required_feature_count = (
        schema.names if carry is None else carry
    ), version.model.features_needed
    if required_feature_count > len(schema.names):
        raise SchemaMismatch(
            f"version {version.version} of {version.name} needs {required_feature_count} features, not {schema.names}"
        )

    def score(events: DataFrame) -> DataFrame:
        explain_columns = (
            [F.lit(version.number).alias("model_version"), "probability"]
            if explain
            else []
        )
        return with_predictions(events, version.model).select(
            *RECORD_ID, *carry, *explain_columns, PREDICTION_COLUMN
        )

    return Scorer(score, carry, partial(check_events, schema=schema))


def row_scorer(
    schema: StructType, model: BoostedTrees, features: Sequence[str]
) -> Scorer:
    """Build a scorer for events that are rows of an arbitrary table, preserving all published columns.

    ``features`` lists numeric or string columns of ``schema``, in the model's input order.
    """
    supported_columns = {
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType | StringType)
    }
    if invalid_features := [name for name in features if name not in supported_columns]:
        raise SchemaMismatch(
            f"the model needs text or numbers in the columns {', '.join(invalid_features)}"
        )
    if max(model.features_needed, 1) > len(features):
        raise SchemaMismatch(f"the model needs more features than {list(features)}")
    if conflicting_columns := [
        name
        for name in schema.names
        if name.lower() in ("probability", PREDICTION_COLUMN, "batch_id")
    ]:
        raise SchemaMismatch(
            f"scoring adds the columns {', '.join(conflicting_columns)}, which the table has already"
        )

    def score(events: DataFrame) -> DataFrame:
        return with_predictions(events, model).select(
            "row.*", "probability", PREDICTION_COLUMN
        )

    return Scorer(score, ["row"], partial(check_rows, schema=schema, features=features))


def function_scorer(
    score_fn: BatchFunction, schema: StructType | str, is_positive: Column
) -> Scorer:
    """Build a scorer from a function that maps a pandas DataFrame of features to one matching ``schema``.

    ``is_positive`` is a condition on the output columns; where it holds, the prediction is ``yes``.
    """

    def score(events: DataFrame) -> DataFrame:
        scored = with_function_scores(events, score_fn, schema)
        return scored.withColumn(PREDICTION_COLUMN, to_yes_no(is_positive)).drop(
            "features"
        )

    return Scorer(score)


def request_scorer(
    responder: Responder, max_rows: int = MAX_REQUEST_ROWS, carry: Sequence[str] = ()
) -> Scorer:
    """Build a scorer from a function that maps a request body to a response body, such as an endpoint call.

    Each request contains up to ``max_rows`` events, and an empty micro-batch sends no requests.
    The event columns in ``carry`` are passed through alongside the prediction.
    """
    return Scorer(
        lambda events: score_by_requests(events, responder, RECORD_ID, max_rows), carry
    )
