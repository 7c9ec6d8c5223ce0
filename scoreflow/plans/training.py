"""Jobs that train boosted trees on the labelled samples, log the runs and save the models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.functions.numbers import logistic
from scoreflow.models.boosting import Settings
from scoreflow.models.experiment import DEFAULT_RUN_NAME, Experiment
from scoreflow.models.refit import refit_leaves
from scoreflow.models.registry import Registry
from scoreflow.models.stopping import EarlyStopping, best_stage
from scoreflow.models.tracking import Run, Tracker
from scoreflow.models.trees import leaf_indices
from scoreflow.operators.samples import (
    SAMPLE_KEY,
    filter_labelled_samples,
    read_wine_samples,
)
from scoreflow.operators.scoring import margin, with_predictions
from scoreflow.plans.preparation import write_training_set
from scoreflow.session import create_local_df
from scoreflow.wine import MODEL_NAME
from scoreflow.workspace import Workspace


def start_experiment(
    samples: DataFrame, workspace: Workspace, *held_out: str, experiment_id: int = 0
) -> Experiment:
    """Write the training set from ``samples`` and hold out 20% for each split named in ``held_out``."""
    training_set = write_training_set(samples, workspace)
    return Experiment.holding_out(
        training_set, Tracker(workspace, experiment_id), *held_out
    )


def start_experiment_from_source(
    spark: SparkSession,
    source: str,
    target: str | None,
    *held_out: str,
    experiment_id: int = 0,
) -> Experiment:
    """Call :func:`start_experiment` on a source's white and red samples."""
    samples = read_wine_samples(spark, source)
    workspace = Workspace.open(spark, target)
    return start_experiment(samples, workspace, *held_out, experiment_id=experiment_id)


def recorded_settings() -> list[Column]:
    """Return a logged run's hyperparameters as typed columns."""
    param_types = {"n_estimators": "int", "max_depth": "int", "learning_rate": "double"}
    return [
        F.col("params")[name].cast(data_type).alias(name)
        for name, data_type in param_types.items()
    ]


def row_count(count: int, name: str) -> Column:
    """Return ``count`` as a bigint literal column for a report."""
    return F.lit(count).cast("bigint").alias(name)


def train_boosted_trees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = Settings(),
    experiment_id: int = 0,
) -> DataFrame:
    """Train a classifier on 80% of the labelled samples and return predictions for both splits."""
    experiment = start_experiment_from_source(
        spark, source, target, "test", experiment_id=experiment_id
    )
    (trial,) = experiment.run([settings])
    test_auc = F.lit(trial.auc).cast("double").alias("test_auc")
    return with_predictions(experiment.rows, trial.model).select(
        *SAMPLE_KEY, "label", "split", "probability", "prediction", test_auc
    )


def compare_tree_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tree_counts: Sequence[int] = (100, 200),
    experiment_id: int = 0,
) -> DataFrame:
    """Train one model per tree count on the same split and return the logged runs."""
    experiment = start_experiment_from_source(
        spark, source, target, "test", experiment_id=experiment_id
    )
    trials = experiment.run([Settings(n_estimators=count) for count in tree_counts])
    split_sizes = experiment.sizes()
    n_estimators, max_depth, learning_rate = recorded_settings()
    return experiment.tracker.recorded(trial.run for trial in trials).select(
        n_estimators,
        "run_id",
        "run_name",
        max_depth,
        learning_rate,
        row_count(split_sizes.total(), "graded_rows"),
        row_count(split_sizes["test"], "test_rows"),
        "metrics.training_log_loss",
        "metrics.test_auc",
    )


def reload_model_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = Settings(n_estimators=200),
    experiment_id: int = 0,
) -> DataFrame:
    """Train and save a model, reload it by run id, and fail if its predictions differ from the original's."""
    experiment = start_experiment_from_source(
        spark, source, target, "test", experiment_id=experiment_id
    )
    (trial,) = experiment.run([settings])
    reloaded_model = experiment.check_reload(trial)
    comparison_df = experiment.rows.select(
        *SAMPLE_KEY,
        "label",
        "split",
        logistic(margin(trial.model)).alias("original_probability"),
        logistic(margin(reloaded_model)).alias("reloaded_probability"),
    )
    return comparison_df.selectExpr(
        "*",
        "(original_probability > 0.5) = (reloaded_probability > 0.5) AS same_prediction",
    )


def boost_until_no_gain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = Settings(n_estimators=1000),
    stopping: EarlyStopping = EarlyStopping(),
    experiment_id: int = 0,
) -> DataFrame:
    """Add trees in steps, stopping early when validation loss improves by less than the minimum gain.

    Saves the model truncated to the step with the lowest validation loss. Returns the losses for all
    steps up to ``settings.n_estimators``, with nulls for steps skipped by early stopping.
    """
    experiment = start_experiment_from_source(
        spark, source, target, "validation", experiment_id=experiment_id
    )
    run = Run(DEFAULT_RUN_NAME)
    (stages,) = stopping.boost(experiment.trainer, [settings], experiment.rows)
    losses = {
        len(stage.model.trees): {
            "training_loss": stage.losses.get("train"),
            "validation_loss": stage.losses.get("validation"),
        }
        for stage in stages
    }
    model = best_stage(stages).model
    best_n_trees = len(model.trees)
    experiment.tracker.save_model(run.run_id, model)
    experiment.tracker.record(
        replace(
            run,
            params=asdict(replace(settings, n_estimators=best_n_trees)),
            metrics=losses[best_n_trees],
        )
    )
    steps = [
        {
            "n_trees": n_trees,
            **losses.get(n_trees, {}),
            "is_chosen": n_trees == best_n_trees,
        }
        for n_trees in stopping.steps(settings.n_estimators)
    ]
    schema = (
        "n_trees int, training_loss double, validation_loss double, is_chosen boolean"
    )
    return create_local_df(spark, steps, schema)


def export_fitted_trees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = Settings(),
    experiment_id: int = 0,
) -> DataFrame:
    """Train on all labelled samples with exact splits and write the ``fitted_trees`` table.

    The table has one row per node, which is enough to score outside the cluster: traverse each tree
    from node 0, following ``left_node`` if the feature is at most ``threshold`` and ``right_node``
    otherwise, then add each tree's resulting ``leaf_value`` to ``base_score``.
    """
    experiment = replace(
        start_experiment_from_source(
            spark, source, target, experiment_id=experiment_id
        ),
        exact=True,
    )
    (trial,) = experiment.run([settings], measure_on=None)
    nodes = (
        experiment.tracker.saved_model(trial.run.run_id)
        .selectExpr("base_score", "posexplode(trees) AS (tree_no, tree)")
        .selectExpr("base_score", "tree_no", "posexplode(tree) AS (node_no, node)")
    )
    table = experiment.tracker.workspace.table("fitted_trees")
    table.replace(nodes.select("tree_no", "node_no", "node.*", "base_score"))
    return table.read()


def refit_leaf_values(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_name: str = MODEL_NAME,
    learning_rate: float = 0.1,
    experiment_id: int = 0,
) -> DataFrame:
    """Refit the latest model's leaf values on the labelled samples, keeping its splits.

    The result is registered as the next version in the target's registry. Returns one row per leaf.
    """
    workspace = Workspace.open(spark, target)
    registry = Registry.in_workspace(workspace, source)
    tracker = Tracker(workspace, experiment_id)
    latest = registry.latest(model_name)
    run = Run(
        "refit_leaves", {"from_version": latest.version, "learning_rate": learning_rate}
    )
    labelled_df = filter_labelled_samples(read_wine_samples(spark, source))
    model, node_row_counts = refit_leaves(labelled_df, latest.model, learning_rate)
    tracker.save_model(run.run_id, model)
    tracker.record(run)
    registry.register(model_name, run.run_id, model)
    leaves = [
        {
            "tree_no": tree_no,
            "node_no": node_no,
            "leaf_rows": node_row_counts[tree_no][node_no],
            "leaf_value": tree[node_no].leaf_value,
        }
        for tree_no, tree in enumerate(model.trees)
        for node_no in leaf_indices(tree)
    ]
    return create_local_df(
        spark, leaves, "tree_no int, node_no int, leaf_rows bigint, leaf_value double"
    )


JOBS = (
    train_boosted_trees,
    compare_tree_counts,
    reload_model_check,
    boost_until_no_gain,
    export_fitted_trees,
    refit_leaf_values,
)
