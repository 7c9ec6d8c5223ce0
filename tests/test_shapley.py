"""Test Shapley values against a brute-force reference that evaluates every feature subset on every background row."""

import math
import random
from itertools import combinations
from statistics import fmean

import pytest

from scoreflow.models.trees import BoostedTrees, Node
from scoreflow.plans.evaluation import explain_predictions
from scoreflow.wine import FEATURES
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_of

SPLIT_FEATURES = (0, 3, 8, 10, 11)


def random_tree(rng: random.Random, depth: int) -> tuple[Node, ...]:
    """Build an unbalanced tree with repeated features along a path and thresholds equal to sample values."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_idx = len(nodes)
        nodes.append(Node(leaf_value=rng.randrange(-64, 64) / 32))
        if remaining_depth and rng.random() < 0.9:
            feature = rng.choice(SPLIT_FEATURES)
            threshold = brute_force.features(made_up.wine(rng.randrange(12)))[feature]
            nodes[node_idx] = Node(
                feature,
                threshold,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            )
        return node_idx

    build_subtree(depth)
    return tuple(nodes)


def brute_force_shapley_values(
    model: BoostedTrees, sample: list[float], background: list[list[float]]
) -> dict[str, float]:
    def mean_margin(subset: frozenset[int]) -> float:
        masked_rows = (
            [sample[i] if i in subset else value for i, value in enumerate(row)]
            for row in background
        )
        return fmean(brute_force.margin(model, row) for row in masked_rows)

    n = len(SPLIT_FEATURES)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(SPLIT_FEATURES, size)
    ]
    margins = {subset: mean_margin(subset) for subset in subsets}
    values = dict.fromkeys(FEATURES, 0.0)
    for subset in subsets:
        for i in set(SPLIT_FEATURES) - subset:
            values[FEATURES[i]] += (
                (margins[subset | {i}] - margins[subset])
                / n
                / math.comb(n - 1, len(subset))
            )
    return {
        "base_margin": margins[frozenset()],
        **values,
        "margin": brute_force.margin(model, sample),
    }


@pytest.mark.parametrize("depths", [(), (0,), (1, 2, 5, 7)])
def test_shapley_values_match_brute_force(spark, tmp_path, depths):
    rng = random.Random(3)
    model = BoostedTrees(-0.25, tuple(random_tree(rng, depth) for depth in depths))
    white = [
        made_up.wine(i % 9, sample_id=i, quality="6", is_red=0.0) for i in range(12)
    ]
    red = [made_up.wine(i + 20, sample_id=i, quality="7", is_red=1.0) for i in range(5)]
    samples = [made_up.wine(i % 8, sample_id=i) for i in range(10)]
    source = made_up.write_source(
        tmp_path,
        white_wine=[*white, made_up.wine(50, sample_id=50, quality="unrated")],
        red_wine=[*red, made_up.wine(51, sample_id=51, quality="5", ph="n/a")],
        inference_samples=[*samples, made_up.wine(sample_id=99, is_red=None)],
        model_versions=[{**made_up.versions()[0], **model.as_row()}],
    )
    background = [brute_force.features(row) for row in white + red]
    expected = [
        {
            "sample_id": row["sample_id"],
            **brute_force_shapley_values(model, brute_force.features(row), background),
        }
        for row in samples
    ]
    actual = rows_of(explain_predictions(spark, source).orderBy("sample_id"))
    assert actual == [pytest.approx(row, rel=0, abs=1e-13) for row in expected]


def test_shapley_values_sum_to_margin_for_large_model(spark, small):
    rows = rows_of(explain_predictions(spark, small))
    errors = [
        row["base_margin"] + math.fsum(row[name] for name in FEATURES) - row["margin"]
        for row in rows
    ]
    assert len(rows) > 200 and max(map(abs, errors)) < 1e-12


def test_explanations_are_empty_without_labeled_samples(spark, tmp_path, small):
    source = made_up.write_source(
        tmp_path, inference_samples=[made_up.wine(sample_id=1)]
    )
    explanations_df = explain_predictions(spark, source)
    assert_same_rows(explanations_df, [])
    assert explanations_df.dtypes == explain_predictions(spark, small).dtypes
