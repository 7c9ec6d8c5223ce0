"""Jobs that tune the number of trees, their depth and the learning rate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.models.experiment import Experiment, Trial, best_trial
from scoreflow.models.search import (
    HyperparameterSearch,
    SearchSpace,
    random_proposer,
    tpe_proposer,
)
from scoreflow.models.stopping import EarlyStopping
from scoreflow.plans.training import (
    start_experiment_from_source,
    recorded_settings,
    row_count,
)


def _read_recorded_trials(
    experiment: Experiment, trials: Sequence[Trial], *extra_columns: Column | str
) -> DataFrame:
    """Read each trial's number, hyperparameters and ``extra_columns`` from the runs table."""
    is_best = F.col("run_id") == best_trial(trials).run.run_id
    runs = experiment.tracker.recorded(trial.run for trial in trials).withColumn(
        "is_best", is_best
    )
    trial_no = F.col("params.trial_no").cast("int").alias("trial_no")
    return runs.select(trial_no, *recorded_settings(), *extra_columns)


def tune_random_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = 2,
    parallelism: int = 2,
    seed: int = 0,
    space: SearchSpace = SearchSpace(),
    experiment_id: int = 0,
) -> DataFrame:
    """Run a random hyperparameter search, logging each trial as a nested run, and return the trials."""
    experiment = start_experiment_from_source(
        spark, source, target, "test", experiment_id=experiment_id
    )
    proposer = random_proposer(experiment.tracker, space, seed)
    completed_trials = HyperparameterSearch(
        experiment, proposer, trials, parallelism
    ).by_test_auc()
    labelled_count = row_count(experiment.sizes().total(), "graded_rows")
    loss = (-F.col("metrics.test_auc")).alias("loss")
    return _read_recorded_trials(
        experiment,
        completed_trials,
        labelled_count,
        "metrics.test_auc",
        loss,
        "is_best",
    )


def tune_adaptive_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = 6,
    parallelism: int = 3,
    seed: int = 0,
    space: SearchSpace = SearchSpace(),
    min_gain: float | None = None,
    experiment_id: int = 0,
) -> DataFrame:
    """Run a TPE search in batches, sampling the first at random and later ones near the best trials so far.

    Higher parallelism finishes sooner, but bases each proposal on fewer results. A trial fits all its
    proposed trees unless ``min_gain`` is set, in which case it stops early once 20 more trees improve
    validation loss by less than that. A trial's ``loss`` is its negative validation AUC, and only the
    best trial is evaluated on the test set. Returns the trials.
    """
    experiment = start_experiment_from_source(
        spark, source, target, "test", "validation", experiment_id=experiment_id
    )
    if min_gain is not None:
        experiment = replace(experiment, stopping=EarlyStopping(min_gain=min_gain))
    proposer = tpe_proposer(
        random_proposer(experiment.tracker, space, seed), parallelism, space, seed
    )
    return _read_recorded_trials(
        experiment,
        HyperparameterSearch(
            experiment, proposer, trials, parallelism
        ).by_validation_auc(),
        F.col("params.wave_no").cast("int").alias("wave_no"),
        F.col("metrics.fitted_trees").cast("int").alias("fitted_trees"),
        "metrics.validation_auc",
        (-F.col("metrics.validation_auc")).alias("loss"),
        "is_best",
        "metrics.test_auc",
    )


def tune_on_validation_split(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = 2,
    parallelism: int = 2,
    seed: int = 0,
    space: SearchSpace = SearchSpace(),
    experiment_id: int = 0,
) -> DataFrame:
    """Run a random search against a validation set and evaluate only the best trial on the test set.

    This avoids the optimistic bias of using test AUC for model selection. Returns the trials.
    """
    experiment = start_experiment_from_source(
        spark, source, target, "test", "validation", experiment_id=experiment_id
    )
    proposer = random_proposer(experiment.tracker, space, seed)
    completed_trials = HyperparameterSearch(
        experiment, proposer, trials, parallelism
    ).by_validation_auc()
    split_sizes = experiment.sizes()
    return _read_recorded_trials(
        experiment,
        completed_trials,
        row_count(split_sizes.total(), "graded_rows"),
        *(
            row_count(split_sizes[split], f"{split}_rows")
            for split in ("train", "validation", "test")
        ),
        "metrics.validation_auc",
        "is_best",
        "metrics.test_auc",
    )


JOBS = (tune_random_search, tune_adaptive_search, tune_on_validation_split)
