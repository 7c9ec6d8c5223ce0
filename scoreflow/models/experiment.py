"""Model training and evaluation on a fixed train/validation/test split of the labelled samples."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.models.boosting import Settings, Trainer
from scoreflow.models.stopping import EarlyStopping, best_stage
from scoreflow.models.tracking import Run, Tracker
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.metrics import confusion_metrics, exact_auc
from scoreflow.operators.samples import SAMPLE_KEY
from scoreflow.operators.scoring import margin, with_margin_per_model
from scoreflow.operators.splits import (
    TEST_SEED,
    VALIDATION_SEED,
    exact_holdout,
    random_holdout,
)
from scoreflow.wine import FEATURES

DEFAULT_RUN_NAME = "gradient_boost"

_SEEDS = {"test": TEST_SEED, "validation": VALIDATION_SEED}


class ReloadMismatch(RuntimeError):
    """Raised when a reloaded model's predictions differ from the original model's."""


@dataclass(frozen=True)
class Trial:
    """A fitted model and its run; ``auc`` is ``None`` if the holdout set is missing either class."""

    settings: Settings
    model: BoostedTrees
    run: Run
    auc: float | None

    @property
    def loss(self) -> float:
        """The search objective to minimize: negative AUC, or infinity if there is no AUC."""
        return math.inf if self.auc is None else -self.auc


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest AUC, breaking ties in favour of the later trial."""
    return min(reversed(trials), key=lambda trial: trial.loss)


def _in_holdout(df: DataFrame, seed: int) -> Column:
    """Return a predicate for an exact 20% holdout by sample ID, or a random one by features if IDs are absent."""
    if "sample_id" in df.columns:
        return exact_holdout(df, SAMPLE_KEY, seed)
    return random_holdout(FEATURES, seed)


@dataclass(frozen=True)
class Experiment:
    """Trains, evaluates and tracks models on one dataset.

    ``rows`` has the columns ``features``, ``label`` and ``split`` (train, validation or test).
    With ``exact``, every distinct value is a candidate threshold. With ``stopping``, each model is
    truncated to its best stage on the validation set, and its trial and run report that tree count.
    """

    rows: DataFrame
    tracker: Tracker
    exact: bool = False
    stopping: EarlyStopping | None = None

    @classmethod
    def holding_out(
        cls, training_df: DataFrame, tracker: Tracker, *splits: str
    ) -> Experiment:
        """Create an experiment, assigning each of ``splits`` a reproducible 20% of the remaining rows."""
        df = training_df.withColumn("split", F.lit("train"))
        for split in splits:
            is_train = F.col("split") == "train"
            is_holdout = is_train & _in_holdout(df.where(is_train), _SEEDS[split])
            df = df.withColumn(
                "split", F.when(is_holdout, split).otherwise(F.col("split"))
            )
        return cls(
            df.withColumn("features", F.struct(*FEATURES)).drop(*FEATURES), tracker
        )

    def part(self, split: str) -> DataFrame:
        """Return the rows in the given split."""
        return self.rows.where(F.col("split") == split)

    @cached_property
    def trainer(self) -> Trainer:
        """The trainer shared by all fits, so the training set's quantiles are computed only once."""
        return Trainer(self.part("train"), self.exact)

    def sizes(self) -> Counter[str]:
        """Return the row count of each split."""
        return Counter(dict(self.rows.groupBy("split").count().collect()))

    def figures(
        self, models: Sequence[BoostedTrees], split: str
    ) -> list[dict[str, float]]:
        """Compute each model's log loss, accuracy, precision, recall and F1.

        Metrics are keyed as ``<split>_<metric>``, except that the train split uses the prefix ``training``.
        """
        prefix = "training" if split == "train" else split
        metric_names = (
            "log_loss",
            "accuracy",
            "precision_score",
            "recall_score",
            "f1_score",
        )
        metrics = [{} for _ in models]
        scored_df = with_margin_per_model(self.part(split), models)
        for row in confusion_metrics(scored_df, "model_no").collect():
            metrics[row.model_no] = {
                f"{prefix}_{name}": row[name]
                for name in metric_names
                if row[name] is not None
            }
        return metrics

    def aucs(self, models: Sequence[BoostedTrees], split: str) -> list[float | None]:
        """Compute each model's exact ROC AUC on the given split."""
        scored_df = with_margin_per_model(self.part(split), models)
        auc_by_model = {
            row.model_no: row.auc for row in exact_auc(scored_df, "model_no").collect()
        }
        return [auc_by_model.get(model_no) for model_no in range(len(models))]

    def _models(self, settings: Sequence[Settings]) -> list[BoostedTrees]:
        if self.stopping is None:
            return self.trainer.fit_many(settings)
        histories = self.stopping.boost(self.trainer, settings, self.part("validation"))
        return [best_stage(stages).model for stages in histories]

    def fit(
        self, settings: Sequence[Settings], measure_on: str | None = "test"
    ) -> list[Trial]:
        """Fit all configurations together on the training set and evaluate AUC on the ``measure_on`` split."""
        runs = [Run(DEFAULT_RUN_NAME) for _ in settings]
        models = self._models(settings)
        aucs = self.aucs(models, measure_on) if measure_on else [None] * len(models)
        trials = []
        for config, model, run, auc, metrics in zip(
            settings, models, runs, aucs, self.figures(models, "train")
        ):
            metrics["fitted_trees"] = float(len(model.trees))
            if auc is not None:
                metrics[f"{measure_on}_auc"] = auc
            fitted_config = replace(config, n_estimators=len(model.trees))
            params = {
                **asdict(fitted_config),
                **({"max_bins": "exact"} if self.exact else {}),
            }
            trials.append(
                Trial(
                    fitted_config,
                    model,
                    replace(run, params=params, metrics=metrics),
                    auc,
                )
            )
        return trials

    def keep(self, trials: Sequence[Trial]) -> None:
        """Save the trials' models and then log their runs, so a run is never logged without its model."""
        for trial in trials:
            self.tracker.save_model(trial.run.run_id, trial.model)
        self.tracker.record(*(trial.run for trial in trials))

    def run(
        self, settings: Sequence[Settings], measure_on: str | None = "test"
    ) -> list[Trial]:
        """Train models with :meth:`fit` and save the results with :meth:`keep`."""
        trials = self.fit(settings, measure_on)
        self.keep(trials)
        return trials

    def check_reload(self, trial: Trial) -> BoostedTrees:
        """Reload a saved trial's model by run ID, raising :class:`ReloadMismatch` if any margin differs."""
        reloaded = self.tracker.load_model(trial.run.run_id)
        mismatch_count = self.rows.where(
            margin(trial.model) != margin(reloaded)
        ).count()
        if mismatch_count:
            raise ReloadMismatch(
                f"the saved model of run {trial.run.run_id} differs on {mismatch_count} rows"
            )
        return reloaded
