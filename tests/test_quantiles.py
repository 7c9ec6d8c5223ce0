"""Tests comparing single-pass quantiles with exact quantiles from a full sort."""

import numpy as np
import pyarrow as pa
import pytest

from scoreflow.operators import quantiles
from scoreflow.operators.quantiles import RANK_TOLERANCE, compute_quantile_cuts

ROWS, PARTS = 30_000, 8


def _compute_cuts(
    spark, columns: dict[str, np.ndarray], partitions: int = 3
) -> list[list[float]]:
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return [cuts.tolist() for cuts in compute_quantile_cuts(df, list(columns), PARTS)]


def _exact_cuts(values: np.ndarray) -> list[float]:
    return np.unique(
        np.quantile(values, np.arange(PARTS + 1) / PARTS, method="inverted_cdf")
    ).tolist()


@pytest.fixture
def draw() -> np.random.Generator:
    return np.random.default_rng(0)


@pytest.fixture
def no_sorting(monkeypatch):
    monkeypatch.delattr(quantiles, "exact_quantiles")


def test_low_cardinality_columns_get_exact_cuts(spark, draw, no_sorting):
    columns = {
        "rounded": draw.normal(size=ROWS).round(2),
        "constant": np.ones(ROWS),
        "extreme": draw.choice([-1e308, -0.0, 0.0, 5e-324, 1e308], ROWS),
    }
    assert _compute_cuts(spark, columns) == [
        _exact_cuts(values) for values in columns.values()
    ]


def test_continuous_cuts_are_within_tolerance_and_independent_of_merge_order(
    spark, draw, no_sorting, monkeypatch
):
    columns = {
        "signed": draw.normal(size=ROWS),
        "narrow": np.where(
            draw.random(ROWS) < 0.01, -999, draw.normal(0.994, 0.003, ROWS)
        ),
        "long_tailed": draw.lognormal(0, 3, ROWS),
    }
    column_cuts = _compute_cuts(spark, columns, partitions=1)
    for values, cuts in zip(columns.values(), column_cuts):
        rank_errors = np.searchsorted(
            np.sort(values), cuts[1:], "right"
        ) * PARTS / ROWS - np.arange(1, PARTS + 1)
        assert (
            cuts[0] == values.min()
            and 0 <= rank_errors.min()
            and rank_errors.max() <= RANK_TOLERANCE
        )
    monkeypatch.setattr(quantiles, "_MERGE_FAN_IN", 2)
    assert (
        _compute_cuts(
            spark,
            {name: np.sort(values) for name, values in columns.items()},
            partitions=7,
        )
        == column_cuts
    )


def test_narrow_peak_in_wide_distribution_gets_exact_cuts(spark, draw):
    peak = np.where(
        draw.random(ROWS) < 0.8, 1e9 + draw.random(ROWS), draw.lognormal(0, 20, ROWS)
    )
    columns = {"plain": np.arange(ROWS) % 50.0, "peak": peak}
    assert _compute_cuts(spark, columns) == [
        _exact_cuts(values) for values in columns.values()
    ]


def test_empty_input_returns_no_cuts(spark):
    assert _compute_cuts(spark, {"nothing": np.zeros(0)}) == [[]]
