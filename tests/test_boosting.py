"""Tests for gradient boosting against a pure Python reference implementation."""

import pickle
import random
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreflow.models import blocks
from scoreflow.models.boosting import BoostingSession, Settings, Trainer
from scoreflow.models.refit import refit_leaves
from scoreflow.models.splitting import HistogramSplitFinder
from scoreflow.models.stopping import EarlyStopping
from scoreflow.models.trees import BoostedTrees, Node
from scoreflow.session import create_local_df
from tests import brute_force
from tests.compare import assert_same_rows


def _generate_samples() -> tuple[list[list[float]], list[bool]]:
    """Generate samples with noisy labels, an outlier, a constant feature and one point in a third of the rows."""
    rng = random.Random(0)
    points = [
        [rng.gauss(), float(rng.randrange(5)), 1.0, rng.random()] for _ in range(200)
    ]
    points += [[0.25, 2.0, 1.0, 0.5]] * 100 + [[-999.0, 1e6, 1.0, 0.0]]
    return points, [
        rng.gauss(point[0] + (point[1] > 2) * point[3]) > 0.8 for point in points
    ]


POINTS, LABELS = _generate_samples()
FEATURE_MATRIX = np.transpose(POINTS)


@pytest.fixture(scope="module")
def rows(spark):
    samples = [
        {"features": dict(zip("abcd", p)), "label": label}
        for p, label in zip(POINTS, LABELS)
    ]
    schema = "features struct<a double, b double, c double, d double>, label boolean"
    return create_local_df(spark, samples, schema)


def mean_log_loss(margins) -> float:
    return np.logaddexp(0, np.where(LABELS, -1, 1) * np.array(margins)).mean()


def tree_depth(tree, node_index: int = 0) -> int:
    node = tree[node_index]
    return (
        0
        if node.feature is None
        else 1
        + max(tree_depth(tree, node.left_node), tree_depth(tree, node.right_node))
    )


def test_tree_traversal_handles_any_node_order_and_tree_size():
    leaf_1, leaf_2, leaf_4 = (Node(leaf_value=value) for value in (1, 2, 4))
    reversed_tree = (Node(0, 0.25, 4, 3), leaf_1, leaf_2, Node(1, 2, 2, 1), leaf_4)
    deep_tree_nodes = [
        node
        for i in range(150)
        for node in (Node(3, i / 150, 2 * i + 1, 2 * i + 2), Node(leaf_value=i / 8))
    ]
    model = BoostedTrees(
        -1.5,
        (
            reversed_tree,
            (Node(leaf_value=0.0),),
            (*deep_tree_nodes, Node(leaf_value=-3)),
        ),
    )
    assert model.margins(FEATURE_MATRIX).tolist() == [
        brute_force.margin(model, point) for point in POINTS
    ]


def test_exact_splits_match_reference_model(rows):
    model = Trainer(rows, exact=True).fit(Settings(6, 2, 0.3))
    expected = brute_force.boosted_margins(POINTS, LABELS, trees=6, depth=2, rate=0.3)
    assert model.margins(FEATURE_MATRIX) == pytest.approx(expected, abs=1e-4)


def test_sort_based_splits_match_histogram_splits(rows, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 37)
    monkeypatch.setattr(blocks, "_MAX_SORTED_TASK_ROWS", 250)
    settings = [Settings(8, 3, 0.5), Settings(3, 5, 1.0)]
    sort_based_models = Trainer(rows, exact=True, max_exact_bins=10).fit_many(settings)
    assert sort_based_models == Trainer(rows, exact=True).fit_many(settings)


@pytest.mark.parametrize(
    "settings",
    [Settings(20, 3, 0.1), Settings(8, 5, 1.0), Settings(8, 4, 0.8, max_bins=5)],
)
def test_staged_margins_match_reference_on_same_bins(rows, settings):
    trainer = Trainer(rows)
    model = trainer.fit(settings)
    bin_edges = trainer.bin_ends(settings.max_bins)
    assert max(map(len, bin_edges)) <= settings.max_bins + 1
    assert {tree_depth(tree) for tree in model.trees} == {settings.max_depth}
    binned = np.transpose(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, FEATURE_MATRIX)
        ]
    ).tolist()
    expected = brute_force.boosted_stages(binned, LABELS, *astuple(settings)[:3])
    for margins, expected_margins in zip(
        model.staged_margins(FEATURE_MATRIX), expected, strict=True
    ):
        assert margins == pytest.approx(expected_margins, rel=1e-4, abs=1e-4)


def test_large_blocks_are_compact_and_block_size_does_not_affect_model(
    spark, monkeypatch
):
    random_df = spark.range(0, 150_000, 1, 2).selectExpr(
        "rand(10) AS a", "rand(20) AS b", "rint(rand(30)) AS c"
    )
    train_df = random_df.selectExpr(
        "struct(a, b, c, a * b AS d) AS features", "a + b * c > rand(40) * 2 AS label"
    )
    monkeypatch.setattr(blocks, "_MIN_TASK_ROWS", 100_000)
    trainer = Trainer(train_df)
    settings = Settings(2, 4, 0.5)
    with blocks.BinnedRows(train_df, 150_000, trainer.bin_ends(64), [0.5]) as binned:
        block_count, total_bytes = binned.total(
            lambda block: np.array([1, len(pickle.dumps(tuple(block)))]), (2,)
        )
    assert block_count == 2 and total_bytes < 10 * 150_000
    model = trainer.fit(settings)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 125)
    assert trainer.fit(settings) == model


@pytest.mark.parametrize("margin", [-0.5, 0.1, 1024.0, -1e30])
def test_cached_margins_keep_full_precision(rows, margin):
    with blocks.BinnedRows(
        rows, len(POINTS), [np.array([np.inf])] * 4, [margin]
    ) as binned:
        assert binned.total(
            lambda block: (block.margins(0) == margin).sum(), ()
        ) == len(POINTS)


def test_finished_model_margins_are_dropped_from_cache(rows):
    with blocks.BinnedRows(
        rows, len(POINTS), Trainer(rows).bin_ends(64), [0.0, 0.0]
    ) as binned:
        BoostingSession(
            HistogramSplitFinder(binned), 0.0, [Settings(1, 1), Settings(20, 1)]
        ).grow_to(7)
        assert binned.total(
            lambda block: sum(map(len, block.cached_margins.values())), ()
        ) == len(POINTS)


def test_large_newton_step_is_not_clipped(spark):
    imbalanced_df = spark.range(100).selectExpr(
        "struct(double(id = 0) AS a) AS features", "id = 0 AS label"
    )
    ((_, _, right_leaf),) = Trainer(imbalanced_df).fit(Settings(1, 1, 1.0)).trees
    assert right_leaf.leaf_value == pytest.approx(0.99 / (0.01 * 0.99))


def test_leaf_values_are_newton_steps_on_current_residuals(rows):
    model = Trainer(rows).fit(Settings(15, 3, 0.1))
    for leaf in brute_force.refitted_leaves(model, POINTS, LABELS, 0.1):
        node = model.trees[leaf["tree_no"]][leaf["node_no"]]
        assert node.leaf_value == pytest.approx(leaf["leaf_value"], abs=1e-4)


def test_model_is_independent_of_partitioning_and_jointly_trained_models(rows):
    settings = Settings(15, 3, 0.5)
    models = Trainer(rows).fit_many(
        [Settings(4, 5, 1.0), replace(settings, n_estimators=20), settings]
    )
    assert [len(model.trees) for model in models] == [4, 20, 15]
    assert models[2] == Trainer(rows.orderBy(F.rand(1)).repartition(5)).fit(settings)


def test_training_recovers_from_cache_eviction(spark, rows, monkeypatch):
    settings = Settings(14, 2, 0.3)
    expected = Trainer(rows).fit(settings)
    monkeypatch.setattr(blocks, "_TREES_PER_CACHING", 2)
    monkeypatch.setattr(blocks, "_CACHINGS_PER_CHECKPOINT", 2)
    with Trainer(rows).growing([settings]) as boosting_session:
        for tree_count in range(1, settings.n_estimators + 1):
            (model,) = boosting_session.grow_to(tree_count)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert model == expected


def test_stopping_early_unpersists_cached_rdds(spark, rows):
    with Trainer(rows).growing([Settings()]) as boosting_session:
        boosting_session.grow_to(1)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_early_stopping_uses_per_model_validation_loss(rows):
    trainer = Trainer(rows)
    validation_df = rows.withColumn("split", F.lit("validation"))
    settings = [Settings(50, 1, 0.001), Settings(11, 3, 0.2), Settings(2, 2, 0.2)]
    histories = EarlyStopping(trees_per_step=3, min_gain=0.005).boost(
        trainer, settings, validation_df
    )
    assert [[len(stage.model.trees) for stage in history] for history in histories] == [
        [3, 6],
        [3, 6, 9, 11],
        [2],
    ]
    assert histories[1][-1].model == trainer.fit(settings[1])
    for stage in histories[1]:
        assert stage.validation_loss == pytest.approx(
            mean_log_loss(stage.model.margins(FEATURE_MATRIX))
        )


@pytest.mark.parametrize(
    ("condition", "sign"), [("label", 1), ("NOT label", -1), ("false", 0)]
)
def test_single_class_or_empty_input_yields_constant_model(rows, condition, sign):
    model = Trainer(rows.where(condition)).fit(Settings(n_estimators=3))
    assert len(model.trees) == 3 and set(np.sign(model.margins(FEATURE_MATRIX))) == {
        sign
    }


def test_model_serialization_round_trip(rows):
    model = Trainer(rows).fit(Settings(n_estimators=3))
    assert BoostedTrees.from_row(model.as_row()) == model


@pytest.mark.parametrize("count", [0, len(POINTS)])
def test_refit_leaves_matches_reference(rows, count):
    unreached_leaf_tree = (
        Node(2, 0.0, 1, 2),
        Node(leaf_value=5.0),
        Node(leaf_value=5.0),
    )
    fitted = Trainer(rows).fit(Settings(14, 2, 1.0))
    model = BoostedTrees(
        -1.0, (*fitted.trees, unreached_leaf_tree, (Node(leaf_value=1.0),))
    )
    refitted, node_row_counts = refit_leaves(rows.limit(count), model, 0.1)
    expected = brute_force.refitted_leaves(model, POINTS[:count], LABELS[:count], 0.1)
    actual = [
        dict(
            tree_no=t,
            node_no=n,
            leaf_rows=node_row_counts[t][n],
            leaf_value=node.leaf_value,
        )
        for t, tree in enumerate(refitted.trees)
        for n, node in enumerate(tree)
        if node.leaf_value is not None
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "change",
    [{"n_estimators": 0}, {"max_depth": 30}, {"learning_rate": 0.0}, {"max_bins": 1}],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)
