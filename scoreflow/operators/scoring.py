"""Apply models to the ``features`` struct of a batch or streaming DataFrame, on the executors.

Trees are evaluated with NumPy on Arrow batches. A nested ``CASE`` expression for a hundred trees
exceeds the JVM's compilation limits and benchmarks ten times slower. Only the features are
serialized to Python.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.functions.labels import to_yes_no
from scoreflow.functions.numbers import logistic
from scoreflow.models.trees import BoostedTrees
from scoreflow.wine import PREDICTION_COLUMN

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame]


def feature_matrix(features: pa.StructArray) -> np.ndarray:
    """Convert the features to a matrix of shape ``(n_features, n_rows)``, with nulls as NaN."""
    return np.stack(
        [field.to_numpy(zero_copy_only=False) for field in features.flatten()]
    )


def margin(model: BoostedTrees) -> Column:
    """Return the model's log-odds of good quality, or null for a row with a missing feature."""

    @F.arrow_udf("double")
    def tree_margin(features: pa.Array) -> pa.Array:
        matrix = feature_matrix(features)
        return pa.array(model.margins(matrix), mask=np.isnan(matrix).any(axis=0))

    return tree_margin("features")


def with_predictions(df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``margin``, ``probability``, the boolean ``prediction`` and its yes/no label.

    All four are null for a row with a missing feature.
    """
    probability = logistic(F.col("margin"))
    return df.withColumn("margin", margin(model)).withColumns(
        {
            "probability": probability,
            "prediction": probability > 0.5,
            PREDICTION_COLUMN: F.when(
                F.col("margin").isNotNull(), to_yes_no(probability > 0.5)
            ),
        }
    )


def margins(models: Sequence[BoostedTrees]) -> Column:
    """Return an array of log-odds, one per model. Rows must have complete features."""

    @F.arrow_udf("array<double>")
    def tree_margins(features: pa.Array) -> pa.Array:
        matrix = feature_matrix(features)
        values = np.column_stack([model.margins(matrix) for model in models]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(models)), values
        )

    return tree_margins("features")


def with_margin_per_model(df: DataFrame, models: Sequence[BoostedTrees]) -> DataFrame:
    """Score with several models in one pass, returning one ``margin`` row per input row and ``model_no``."""
    return df.select(
        "*", F.posexplode(margins(models)).alias("model_no", "margin")
    ).drop("features")


def with_function_scores(
    df: DataFrame, score_fn: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Add the columns in ``schema``, computed from the features by a user-supplied function.

    ``score_fn`` receives a pandas DataFrame of features and must return one row per input row, in order.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    @F.pandas_udf(schema)
    def user_scores(features: pd.DataFrame) -> pd.DataFrame:
        row_count = len(features)
        scores = score_fn(features)
        if len(scores) != row_count:
            raise ValueError(f"the scorer returned {len(scores)} rows for {row_count}")
        return scores

    return df.withColumn("scores", user_scores("features")).select(
        *df.columns, "scores.*"
    )
