"""Hyperparameter tuning with random search or a tree-structured Parzen estimator (TPE)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.numbers import uniform
from scoreflow.models.boosting import Settings
from scoreflow.models.experiment import Experiment, Trial, best_trial
from scoreflow.models.tracking import Run, Tracker
from scoreflow.session import create_local_df

SEARCH_RUN_NAME = "gb_search"

# Takes the completed trials and a count, and returns that many configurations to try next.
Proposer = Callable[[Sequence[Trial], int], list[Settings]]

_GOOD_TRIAL_FRACTION = 0.25
_NUM_CANDIDATES = 24


@dataclass(frozen=True)
class SearchSpace:
    """Uniformly sampled hyperparameter ranges; tree count and depth are rounded to the nearest integer."""

    n_estimators: tuple[int, int] = (20, 1000)
    max_depth: tuple[int, int] = (2, 5)
    log_learning_rate: tuple[float, float] = (-3.0, 0.0)

    def draw(self, experiments_df: DataFrame, num_trials: int, seed: int) -> DataFrame:
        """Sample hyperparameters per ``experiment_id`` and ``trial_no``, determined by those keys and ``seed``."""

        def sample_param(name: str) -> Column:
            low, high = getattr(self, name)
            return low + (high - low) * uniform(
                seed, "experiment_id", "trial_no", F.lit(name)
            )

        trials_df = experiments_df.selectExpr(
            "experiment_id",
            f"posexplode(array_repeat(0, {num_trials})) AS (trial_no, unused)",
        )
        return trials_df.select(
            "experiment_id",
            "trial_no",
            F.rint(sample_param("n_estimators")).cast("int").alias("n_estimators"),
            F.rint(sample_param("max_depth")).cast("int").alias("max_depth"),
            F.exp(sample_param("log_learning_rate")).alias("learning_rate"),
        )

    def _origin_and_size(self) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.transpose(
            [self.n_estimators, self.max_depth, self.log_learning_rate]
        )
        return low, high - low

    def point_of(self, settings: Settings) -> np.ndarray:
        """Normalize ``settings`` to a point, with the search space scaled to the unit cube."""
        low, span = self._origin_and_size()
        values = [
            settings.n_estimators,
            settings.max_depth,
            math.log(settings.learning_rate),
        ]
        return (values - low) / np.where(span > 0, span, 1)

    def settings_at(self, point: np.ndarray) -> Settings:
        """Convert a point in the unit cube to settings; the inverse of :meth:`point_of`."""
        low, span = self._origin_and_size()
        n_estimators, max_depth, log_learning_rate = (low + span * point).tolist()
        return Settings(
            round(n_estimators), round(max_depth), math.exp(log_learning_rate)
        )


def random_proposer(tracker: Tracker, space: SearchSpace, seed: int) -> Proposer:
    """Create a random search proposer whose sequence is reproducible per experiment and ignores losses."""
    experiment_df = create_local_df(
        tracker.workspace.spark,
        [{"experiment_id": tracker.experiment_id}],
        "experiment_id bigint",
    )

    def propose(completed: Sequence[Trial], count: int) -> list[Settings]:
        samples = sorted(
            space.draw(experiment_df, len(completed) + count, seed).collect()
        )
        return [
            Settings(row.n_estimators, row.max_depth, row.learning_rate)
            for row in samples[-count:]
        ]

    return propose


def _reflect_into_unit_cube(points: np.ndarray) -> np.ndarray:
    """Reflect points into the unit cube; clipping would concentrate them on the boundary and duplicate trials."""
    return 1 - np.abs(points % 2 - 1)


def _parzen_density(
    points: np.ndarray, centres: Sequence[np.ndarray], bandwidth: float
) -> np.ndarray:
    """Evaluate a mixture of the uniform density on the unit cube and one Gaussian kernel per centre."""
    normalizer = (bandwidth * math.sqrt(2 * math.pi)) ** points.shape[1]
    kernels = (
        np.exp(-(((points - centre) / bandwidth) ** 2).sum(axis=1) / 2)
        for centre in centres
    )
    return (1 + sum(kernels) / normalizer) / (1 + len(centres))


def tpe_proposer(
    startup_proposer: Proposer, startup_trials: int, space: SearchSpace, seed: int
) -> Proposer:
    """Create a TPE proposer (Bergstra et al., 2011).

    ``startup_proposer`` is used until ``startup_trials`` trials have completed. After that,
    candidates are sampled around the best 25% of trials (the good set; the rest form the bad set),
    and the one with the highest good-to-bad density ratio is selected. Each proposal joins the bad
    set for the rest of its wave, which discourages similar parallel trials.
    """

    def propose(completed: Sequence[Trial], count: int) -> list[Settings]:
        if len(completed) < max(startup_trials, 1):
            return startup_proposer(completed, count)
        ranked_points = [
            space.point_of(t.settings) for t in sorted(completed, key=lambda t: t.loss)
        ]
        good_count = math.ceil(_GOOD_TRIAL_FRACTION * len(ranked_points))
        good = ranked_points[:good_count]
        bad = ranked_points[good_count:]
        bandwidth = 0.25 / len(ranked_points) ** 0.2
        rng = np.random.default_rng([seed, len(completed)])
        for _ in range(count):
            candidates = _reflect_into_unit_cube(
                rng.normal(rng.choice(good, _NUM_CANDIDATES), bandwidth)
            )
            density_ratios = _parzen_density(
                candidates, good, bandwidth
            ) / _parzen_density(candidates, bad, bandwidth)
            bad.append(candidates[density_ratios.argmax()])
        return [space.settings_at(point) for point in bad[-count:]]

    return propose


@dataclass(frozen=True)
class HyperparameterSearch:
    """Evaluates ``trials`` proposed configurations in batches (waves) of size ``parallelism``.

    Each trial is distributed across the whole cluster, and trials in the same wave share passes
    over the data. A trial's result is independent of the other trials in its wave.
    """

    experiment: Experiment
    propose: Proposer
    trials: int
    parallelism: int

    def __post_init__(self) -> None:
        if self.trials < 1 or self.parallelism < 1:
            raise ValueError(
                "a search needs at least one trial, and at least one at a time"
            )

    def by_test_auc(self, baselines: Sequence[Settings] = ()) -> list[Trial]:
        """Evaluate trials on the test set, saving models and runs after each wave.

        ``baselines`` are fitted with the first wave, logged as top-level runs and returned first.
        """
        completed = []
        for wave in self._waves("test", baselines):
            self.experiment.keep(wave)
            completed += wave
        return completed

    def by_validation_auc(self) -> list[Trial]:
        """Evaluate trials on the validation set and log their runs; test and save only the best model."""
        completed = [trial for wave in self._waves("validation") for trial in wave]
        best = best_trial(completed)
        tracker = self.experiment.tracker
        (test_auc,) = self.experiment.aucs([best.model], "test")
        best_run = replace(best.run, metrics={**best.run.metrics, "test_auc": test_auc})
        tracker.save_model(best_run.run_id, best.model)
        tracker.record(
            *(best_run if trial is best else trial.run for trial in completed)
        )
        return completed

    def _waves(
        self, eval_split: str, baselines: Sequence[Settings] = ()
    ) -> Iterator[list[Trial]]:
        """Log the search's parent run, then fit and yield each wave, with proposed trials as child runs."""
        parent_run = Run(
            SEARCH_RUN_NAME, {"trials": self.trials, "parallelism": self.parallelism}
        )
        self.experiment.tracker.record(parent_run)
        completed: list[Trial] = []
        for wave_no in range(math.ceil(self.trials / self.parallelism)):
            wave_baselines = baselines if wave_no == 0 else ()
            proposed = self.propose(
                completed, min(self.parallelism, self.trials - len(completed))
            )
            wave_trials = self.experiment.fit([*wave_baselines, *proposed], eval_split)
            for trial in wave_trials[len(wave_baselines) :]:
                params = {
                    **trial.run.params,
                    "trial_no": len(completed),
                    "wave_no": wave_no,
                }
                child_run = replace(
                    trial.run,
                    run_name=None,
                    params=params,
                    parent_run_id=parent_run.run_id,
                )
                completed.append(replace(trial, run=child_run))
            yield [*wave_trials[: len(wave_baselines)], *completed[-len(proposed) :]]
