"""Tests for the training and tuning jobs: holdout metrics, run tracking and model persistence."""

import math
from dataclasses import replace
from itertools import groupby, pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.models.boosting import Settings
from scoreflow.models.experiment import Experiment, ReloadMismatch, Trial, best_trial
from scoreflow.models.search import SearchSpace, random_proposer, tpe_proposer
from scoreflow.models.signature import WINE_SIGNATURE
from scoreflow.models.tracking import Run, Tracker
from scoreflow.plans import training, tuning
from scoreflow.plans.sql import expand_fragments
from scoreflow.sources.tables import SchemaMismatch
from tests import made_up
from tests.compare import run_sql

FAST_SETTINGS = Settings(n_estimators=10)
FAST_SEARCH_SPACE = SearchSpace(n_estimators=(20, 40))


def read_experiment_runs(workspace) -> list:
    return workspace.table("experiment_runs").read().orderBy("start_time").collect()


def load_features_and_labels(source: str) -> tuple[list, list]:
    rows = run_sql(expand_fragments("WITH $graded FROM graded"), source)
    return rows["x"].to_pylist(), rows["label"].to_pylist()


def test_holdout_labels_do_not_leak_into_training(spark, small):
    baseline = training.start_experiment_from_source(
        spark, small, None, "test", "validation"
    )
    flipped_df = baseline.rows.withColumn("label", F.expr("label = (split = 'train')"))
    (first,), (second,) = baseline.fit([FAST_SETTINGS]), Experiment(
        flipped_df, baseline.tracker
    ).fit([FAST_SETTINGS])
    assert first.model == second.model and first.auc == pytest.approx(1 - second.auc)


def test_more_trees_reduce_training_loss(spark, small, workspace):
    smaller, larger = sorted(
        training.compare_tree_counts(
            spark, small, workspace.namespace, (10, 20)
        ).collect()
    )
    assert (
        larger.training_log_loss < smaller.training_log_loss
        and larger.run_id != smaller.run_id
    )
    assert larger.test_rows == smaller.test_rows == math.ceil(larger.graded_rows / 5)
    for run in (smaller, larger):
        assert len(Tracker(workspace).load_model(run.run_id).trees) == run.n_estimators


def test_check_reload_detects_mismatched_model(spark, odd):
    experiment = training.start_experiment_from_source(spark, odd, None)
    trial = Trial(FAST_SETTINGS, made_up.make_alcohol_model(10), Run(), None)
    experiment.tracker.save_model(trial.run.run_id, made_up.make_alcohol_model(11))
    with pytest.raises(ReloadMismatch):
        experiment.check_reload(trial)


def test_load_model_rejects_signature_mismatch(workspace):
    reversed_signature = replace(
        WINE_SIGNATURE, inputs=StructType(WINE_SIGNATURE.inputs.fields[::-1])
    )
    Tracker(workspace).save_model(
        "run", made_up.make_alcohol_model(10), reversed_signature
    )
    with pytest.raises(SchemaMismatch):
        Tracker(workspace).load_model("run")


def test_boosting_stops_early_when_validation_loss_plateaus(spark, medium, workspace):
    steps = sorted(
        training.boost_until_no_gain(spark, medium, workspace.namespace).collect()
    )
    assert [step.n_trees for step in steps] == list(range(20, 1_001, 20))
    completed = [step for step in steps if step.validation_loss is not None]
    assert completed == steps[: len(completed)]
    *gains, last_gain = (
        before.validation_loss - after.validation_loss
        for before, after in pairwise(completed)
    )
    assert min(gains) >= 0.005 > last_gain
    assert all(
        before.training_loss > after.training_loss
        for before, after in pairwise(completed)
    )
    (best_step,) = (step for step in steps if step.is_chosen)
    assert (
        best_step.validation_loss
        == min(step.validation_loss for step in completed)
        < 0.4
    )
    (run,) = read_experiment_runs(workspace)
    assert len(Tracker(workspace).load_model(run.run_id).trees) == best_step.n_trees


def test_random_search_results_are_independent_of_parallelism(spark, medium, workspace):
    sequential_df = tuning.tune_random_search(
        spark, medium, trials=3, parallelism=1, space=FAST_SEARCH_SPACE
    )
    parallel_df = tuning.tune_random_search(
        spark, medium, workspace.namespace, 3, 3, space=FAST_SEARCH_SPACE
    )
    trials = sorted(parallel_df.collect())
    assert trials == sorted(sequential_df.collect())
    assert all(trial.loss == -trial.test_auc <= -0.77 for trial in trials)
    assert [trial.is_best for trial in trials] == [
        t.loss == min(u.loss for u in trials) for t in trials
    ]
    parent, *nested = read_experiment_runs(workspace)
    assert (
        parent.run_name == "gb_search"
        and [run.parent_run_id for run in nested] == [parent.run_id] * 3
    )
    for run in nested:
        assert len(Tracker(workspace).load_model(run.run_id).trees) == int(
            run.params["n_estimators"]
        )


def test_only_best_validation_trial_is_evaluated_on_test_set(spark, medium, workspace):
    trials = tuning.tune_on_validation_split(
        spark, medium, workspace.namespace, space=FAST_SEARCH_SPACE
    ).collect()
    worst, best = sorted(trials, key=lambda trial: trial.validation_auc)
    assert best.is_best and best.test_auc >= 0.76
    assert not worst.is_best and worst.test_auc is None
    split_sizes = [best.train_rows, best.validation_rows, best.test_rows]
    assert [size / best.graded_rows for size in split_sizes] == pytest.approx(
        [0.64, 0.16, 0.2], abs=0.001
    )
    (evaluated_run,) = (
        run for run in read_experiment_runs(workspace) if "test_auc" in run.metrics
    )
    assert (
        len(Tracker(workspace).load_model(evaluated_run.run_id).trees)
        == best.n_estimators
    )


def test_adaptive_search_runs_trials_in_batches(spark, small):
    trials = sorted(
        tuning.tune_adaptive_search(
            spark, small, None, 5, 2, space=FAST_SEARCH_SPACE
        ).collect()
    )
    assert [trial.wave_no for trial in trials] == [0, 0, 1, 1, 2]
    assert all(20 <= trial.fitted_trees == trial.n_estimators <= 40 for trial in trials)
    assert all(trial.validation_auc == -trial.loss > 0.75 for trial in trials)
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.loss == min(trial.loss for trial in trials) and best.test_auc > 0.75
    assert all(trial.test_auc is None for trial in trials if trial is not best)


def test_early_stopping_is_opt_in_and_reports_actual_tree_count(spark, small):
    space = SearchSpace(
        n_estimators=(50, 50), max_depth=(1, 1), log_learning_rate=(-9.0, -9.0)
    )
    full, stopped = (
        tuning.tune_adaptive_search(spark, small, None, 1, 1, 0, space, tol).first()
        for tol in (None, 0.1)
    )
    assert (
        full.n_estimators,
        full.fitted_trees,
        stopped.n_estimators,
        stopped.fitted_trees,
    ) == (50, 50, 40, 40)


def test_tpe_outperforms_random_search(workspace):
    space = SearchSpace()

    def loss(settings: Settings) -> float:
        return math.dist(space.point_of(settings), [0.8, 1 / 3, 0.2])

    def get_second_half_losses(proposer) -> list[float]:
        trials = []
        while len(trials) < 30:
            trials += [
                Trial(settings, None, None, -loss(settings))
                for settings in proposer(trials, 5)
            ]
        return [loss(trial.settings) for trial in trials[15:]]

    baseline = random_proposer(Tracker(workspace), space, seed=0)
    assert mean(
        get_second_half_losses(tpe_proposer(baseline, 5, space, seed=0))
    ) < 0.6 * mean(get_second_half_losses(baseline))


def test_best_trial_prefers_latest_on_tie_and_ranks_missing_auc_last():
    trials = [Trial(FAST_SETTINGS, None, Run(), auc) for auc in (0.9, 0.9, 0.8, None)]
    assert best_trial(trials) is trials[1]


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (training.compare_tree_counts, 2),
        (training.boost_until_no_gain, 50),
        (tuning.tune_random_search, 2),
        (tuning.tune_on_validation_split, 2),
    ],
)
def test_reports_preserve_row_count_on_empty_input(spark, empty, job, row_count):
    assert len(job(spark, empty).collect()) == row_count
