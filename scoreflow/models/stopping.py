"""Early stopping: end boosting once the validation loss stops improving."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.functions.numbers import log_loss
from scoreflow.models.boosting import Settings, Trainer
from scoreflow.models.trees import BoostedTrees
from scoreflow.operators.scoring import margins
from scoreflow.session import reliable_checkpoint


class Stage(NamedTuple):
    """An intermediate model, with its mean log loss on each non-empty dataset split."""

    model: BoostedTrees
    losses: dict[str, float]

    @property
    def validation_loss(self) -> float:
        """The validation loss, or zero without validation rows, so that no step improves and boosting stops early."""
        return self.losses.get("validation", 0.0)


def best_stage(stages: Sequence[Stage]) -> Stage:
    """Return the stage with the lowest validation loss, preferring the earliest on ties."""
    return min(stages, key=lambda stage: stage.validation_loss)


def _update_margins(
    eval_df: DataFrame, models: Sequence[BoostedTrees], scored_tree_count: int
) -> DataFrame:
    """Update and checkpoint ``margins`` for all models, skipping the first ``scored_tree_count`` trees."""
    if not scored_tree_count:
        return reliable_checkpoint(
            eval_df.select(
                "features", "label", "split", margins(models).alias("margins")
            )
        )
    increments_df = eval_df.withColumn(
        "added",
        margins(
            [BoostedTrees(0.0, model.trees[scored_tree_count:]) for model in models]
        ),
    )
    return reliable_checkpoint(
        increments_df.withColumn(
            "margins", F.zip_with("margins", "added", lambda a, b: a + b)
        ).drop("added")
    )


def _evaluate_stages(eval_df: DataFrame, models: Sequence[BoostedTrees]) -> list[Stage]:
    stages = [Stage(model, {}) for model in models]
    scored_df = eval_df.select(
        "label", "split", F.posexplode("margins").alias("model_no", "margin")
    )
    losses_df = scored_df.groupBy("model_no", "split").agg(
        F.avg(log_loss(F.col("margin"), F.col("label")))
    )
    for model_no, split, loss in losses_df.collect():
        stages[model_no].losses[split] = loss
    return stages


@dataclass(frozen=True)
class EarlyStopping:
    """Stop once the validation loss improves by less than ``min_gain`` between consecutive steps."""

    trees_per_step: int = 20
    min_gain: float = 0.005

    def __post_init__(self) -> None:
        if self.trees_per_step < 1:
            raise ValueError("a step must have at least one tree")

    def steps(self, max_trees: int) -> list[int]:
        """Return the tree counts at which a model is evaluated, ending with ``max_trees``."""
        return [*range(self.trees_per_step, max_trees, self.trees_per_step), max_trees]

    def boost(
        self, trainer: Trainer, settings: Sequence[Settings], eval_df: DataFrame
    ) -> list[list[Stage]]:
        """Train one model per entry in ``settings`` with early stopping, and return each model's stage history.

        ``eval_df`` is the evaluation data, with columns ``features``, ``label`` and ``split``.
        """
        histories: list[list[Stage]] = [[] for _ in settings]
        active_models = list(range(len(settings)))
        scored_tree_count = 0
        with trainer.growing(settings) as training:
            for tree_count in self.steps(
                max(config.n_estimators for config in settings)
            ):
                models = training.grow_to(tree_count)
                eval_df, scored_tree_count = (
                    _update_margins(eval_df, models, scored_tree_count),
                    tree_count,
                )
                stages = _evaluate_stages(eval_df, models)
                for model_no in list(active_models):
                    histories[model_no].append(stages[model_no])
                    if tree_count >= settings[
                        model_no
                    ].n_estimators or self._has_stalled(histories[model_no]):
                        training.stop(model_no)
                        active_models.remove(model_no)
                if not active_models:
                    break
        return histories

    def _has_stalled(self, stages: Sequence[Stage]) -> bool:
        return (
            len(stages) > 1
            and stages[-2].validation_loss - stages[-1].validation_loss < self.min_gain
        )
