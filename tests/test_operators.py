"""Tests for running sums, quantiles, skew-safe joins, splits and metrics with multiple partitions and hot keys."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scoreflow.operators import splits
from scoreflow.operators.joins import with_group_aggregates, skew_safe_anti_join
from scoreflow.operators.metrics import approximate_auc, exact_auc
from scoreflow.operators.ordering import exact_quantiles, with_running_sums
from scoreflow.operators.samples import union_by_name
from scoreflow.session import create_local_df, session_setting
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_union_aligns_columns_by_name(spark):
    union_df = union_by_name(
        {"x": spark.sql("SELECT 1 a, 2 b"), "y": spark.sql("SELECT 3 c, 4 a")}, "origin"
    )
    assert sorted(map(tuple, union_df.collect())) == [
        ("x", 1, 2, None),
        ("y", 4, None, 3),
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 2_000])
def test_running_sums_span_partitions(spark, count):
    df = spark.range(count).withColumn("size", F.col("id") % 7 - 2)
    summed_df, totals = with_running_sums(df, [F.desc("id")], {"so_far": "size"})
    sizes = [i % 7 - 2 for i in reversed(range(count))]
    assert [row.so_far for row in summed_df.orderBy(F.desc("id")).collect()] == list(
        accumulate(sizes)
    )
    assert totals == {"so_far": sum(sizes)}


@pytest.mark.parametrize("count", [1, 4, 999])
def test_exact_quantiles_with_skewed_values(spark, count):
    rng = random.Random(count)
    rows = [
        {"a": rng.random(), "b": rng.choice([0.0, -0.0, rng.gauss()])}
        for _ in range(count)
    ]
    expected = []
    for column_no, name in enumerate("ab"):
        sorted_values = sorted(row[name] for row in rows)
        for cut_no in range(11):
            value = sorted_values[max(math.ceil(Fraction(cut_no * count, 10)), 1) - 1]
            cumulative_count = sum(other <= value for other in sorted_values)
            expected.append(
                {
                    "column_no": column_no,
                    "cut_no": cut_no,
                    "value": value,
                    "rows_up_to": cumulative_count,
                }
            )
    assert_same_rows(
        exact_quantiles(create_local_df(spark, rows, "a double, b double"), "ab", 10),
        expected,
    )


@pytest.mark.parametrize("max_broadcast", [5, 1_000])
def test_group_joins_are_correct_above_and_below_broadcast_limit(spark, max_broadcast):
    df = spark.range(900).withColumn("key", F.expr("if(id % 3 = 0, -1, id div 9)"))
    enriched_df = with_group_aggregates(
        df, "key", F.max("id").alias("last"), max_broadcast=max_broadcast
    )
    assert_same_rows(
        enriched_df, df.selectExpr("*", "max(id) OVER (PARTITION BY key) AS last")
    )
    keys_df = spark.range(0, 200, 2).toDF("key")
    assert_same_rows(
        skew_safe_anti_join(df, keys_df, "key", max_broadcast),
        df.join(keys_df, "key", "left_anti"),
    )


@pytest.mark.parametrize("count", [0, 1, 5, 6, 1_003])
def test_holdout_size_is_one_fifth_rounded_up(spark, count):
    df = spark.range(count).withColumn("name", F.lit("red"))
    assert df.where(splits.exact_holdout(df, ["name", "id"], seed=1)).count() == -(
        -count // 5
    )


def test_holdout_depends_only_on_keys_and_seed(spark, monkeypatch):
    def get_holdout_ids(df, seed: int) -> set[int]:
        return {
            row.id for row in df.where(splits.exact_holdout(df, ["id"], seed)).collect()
        }

    single_pass_ids = get_holdout_ids(spark.range(3_000, numPartitions=1), seed=1)
    assert get_holdout_ids(spark.range(3_000), seed=2) != single_pass_ids
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    assert (
        get_holdout_ids(spark.range(2_999, -1, -1, numPartitions=7), seed=1)
        == single_pass_ids
    )


@pytest.fixture
def scored() -> list[dict]:
    rng = random.Random(0)
    margin_fns = {
        "wide": lambda label: rng.gauss(label, 2),
        "tied": lambda label: rng.choice([0.5, 0.5, float(label), -1.0]),
        "narrow": lambda label: 0.001 + rng.gauss(label) * 1e-6,
        "extreme": lambda label: 100 + rng.gauss(label),
    }
    rows = [
        {"model": name, "margin": margin_fn(label), "label": label}
        for name, margin_fn in margin_fns.items()
        for label in [True, False, False] * 150
    ]
    return [*rows, {"model": "one label", "margin": 1.0, "label": True}]


@pytest.mark.parametrize(
    ("measure", "tolerance"), [(exact_auc, 1e-12), (approximate_auc, 0.005)]
)
def test_auc_equals_fraction_of_concordant_pairs(spark, scored, measure, tolerance):
    df = create_local_df(spark, scored, "model string, margin double, label boolean")
    results = measure(df, "model").collect()
    assert len(results) == 5
    for result in results:
        pairs = [
            (row["margin"], row["label"])
            for row in scored
            if row["model"] == result.model
        ]
        assert result.positives + result.negatives == len(pairs)
        expected = brute_force.auc(pairs)
        assert result.auc == (
            None if expected is None else pytest.approx(expected, rel=tolerance)
        )
