"""Tests for scoring non-wine tables using their own schemas. All rows, including corrupt ones, are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from scoreflow.models.registry import Registry
from scoreflow.models.trees import BoostedTrees, Node
from scoreflow.plans.stages import score_rows
from scoreflow.session import create_local_df
from scoreflow.sources.tables import SchemaMismatch
from scoreflow.streaming.scorers import row_scorer
from scoreflow.wine import PREDICTION_COLUMN
from tests import brute_force, made_up
from tests.compare import assert_same_rows

# Some column names collide with the intermediate columns created during decoding and scoring.
SCHEMA = (
    "features string, margin double, row bigint, valid boolean, seen timestamp_ntz, day date,"
    " price decimal(20, 4), tags array<string>, weight double, height string"
)
MODEL = BoostedTrees(
    0.0, ((Node(1, 2.0, 1, 2), Node(leaf_value=1.0), Node(leaf_value=-1.0)),)
)


def make_parcel(index: int, **overrides) -> dict:
    return {
        "features": made_up.EDGE_CASE_TEXTS[index],
        "margin": [*made_up.EDGE_CASE_FLAGS, 5e-324, 0.1 + 0.2][index % 8],
        "row": (1 << 63) - 1 - index,
        "valid": [True, False, None][index % 3],
        "seen": datetime(1969 + index, 12, 31, 23, 59, 59, 999_999),
        "day": date(2025, 3, 1),
        "price": Decimal("1234567890123456.7891"),
        "tags": [None, "é"],
        "weight": float(index % 4),
        "height": " 1e2",
        **overrides,
    }


def test_preserves_all_columns_and_rerun_processes_only_new_rows(spark, workspace):
    registry = Registry.in_workspace(workspace)
    topic = workspace.topic("parcels")
    parcels_table = workspace.table("parcels")
    scored_table = workspace.table("scored_parcels")
    registry.register("parcel_model", "run", MODEL)
    valid_rows = [make_parcel(i) for i in (*range(len(made_up.EDGE_CASE_TEXTS)), 0, 0)]
    invalid_rows = [
        make_parcel(0, weight=None),
        make_parcel(1, weight=math.nan),
        make_parcel(2, weight=-math.inf),
        make_parcel(3, height="7.4d"),
    ]
    payload = '{"weight":1,"height":"1"}'
    malformed = [
        None,
        "",
        "null",
        "[]",
        payload + " x",
        payload + '],"x":[',
        f"{payload},{payload}",
        payload.replace("1", '"a"', 1),
    ]
    topic.publish(
        create_local_df(
            spark, [{"value": value} for value in malformed], "key string, value string"
        )
    )
    for batch in (valid_rows[:9] + invalid_rows, valid_rows[9:], []):
        parcels_table.append(create_local_df(spark, batch, SCHEMA))
        scoring_args = (
            registry.table.name,
            "parcel_model",
            ["height", "weight"],
            scored_table.name,
        )
        score_rows(
            spark,
            parcels_table.name,
            topic,
            *scoring_args,
            workspace.checkpoint("parcels"),
        )

    def with_expected_prediction(row: dict) -> dict:
        is_light = row["weight"] <= 2
        return {
            **row,
            "probability": brute_force.logistic(1 if is_light else -1),
            PREDICTION_COLUMN: "yes" if is_light else "no",
        }

    assert scored_table.read().dtypes[:-3] == parcels_table.read().dtypes
    assert_same_rows(
        scored_table.read().drop("batch_id"),
        list(map(with_expected_prediction, valid_rows)),
    )
    rejection_counts_df = (
        scored_table.quarantine.read().groupBy("reason", "feature_name").count()
    )
    assert set(map(tuple, rejection_counts_df.collect())) == {
        ("malformed", None, len(malformed)),
        ("missing_feature", "weight", 1),
        ("bad_feature", "weight", 2),
        ("bad_feature", "height", 1),
    }


@pytest.mark.parametrize(
    ("schema", "features", "message"),
    [
        (SCHEMA, ["height", "depth"], "columns depth"),
        (SCHEMA, ["height", "tags"], "columns tags"),
        (SCHEMA, ["height"], "more features"),
        (f"{SCHEMA}, Probability double", ["height", "weight"], "has already"),
    ],
)
def test_rejects_schema_incompatible_with_model(spark, schema, features, message):
    with pytest.raises(SchemaMismatch, match=message):
        row_scorer(StructType.fromDDL(schema), MODEL, features)
