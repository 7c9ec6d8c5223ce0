"""Tests for the output tables and rerun behaviour of the batch jobs."""

from datetime import timedelta

import pytest

from scoreflow.models.registry import Registry, evaluate_versions
from scoreflow.models.signature import WINE_SIGNATURE
from scoreflow.models.tracking import Run, Tracker
from scoreflow.plans import batch_scoring, experiments, preparation
from scoreflow.session import create_local_df
from scoreflow.sources.tables import SchemaMismatch, read_table
from scoreflow.wine import FEATURES
from tests import made_up
from tests.compare import assert_same_rows, rows_of
from tests.made_up import GOOD, START, record


def snapshot(table) -> list[dict]:
    df = table.read()
    if "metrics" in df.columns:
        df = df.selectExpr(
            "* EXCEPT (metrics)", "string(array_sort(map_entries(metrics))) AS metrics"
        )
    return rows_of(df)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (
            batch_scoring.backfill_topic_probabilities,
            ["topic_probabilities", "topic_probabilities_quarantine"],
        ),
        (batch_scoring.refresh_predictions_table, ["predictions"]),
        (batch_scoring.rescore_history, ["rescored_wines"]),
        (batch_scoring.repair_replayed_batches, ["repaired_wines"]),
        (experiments.merge_metric_log, ["experiment_runs", "metric_log_quarantine"]),
        (preparation.build_training_set, ["training_set", "training_set_quarantine"]),
        (preparation.cast_sample_features, ["inference_samples_quarantine"]),
    ],
)
def test_job_is_idempotent(spark, odd, workspace, job, tables):
    job(spark, odd, workspace.namespace)
    before = {name: snapshot(workspace.table(name)) for name in tables}
    job(spark, odd, workspace.namespace)
    for name, rows in before.items():
        assert rows
        assert_same_rows(snapshot(workspace.table(name)), rows)


def test_unlabelled_samples_are_quarantined_with_raw_values(spark, odd, workspace):
    labelled_df = preparation.build_training_set(spark, odd, workspace.namespace).where(
        "colour = 'white'"
    )
    white_df = read_table(spark, odd, "white_wine")
    quarantine_df = (
        workspace.table("training_set_quarantine").read().where("colour = 'white'")
    )
    assert_same_rows(
        quarantine_df.select(white_df.columns),
        white_df.join(labelled_df, "sample_id", "left_anti"),
    )


def test_metric_merge_preserves_other_columns_and_quarantines_unknown_runs(
    spark, odd, workspace
):
    experiments.merge_metric_log(spark, odd, workspace.namespace)
    runs_df = read_table(spark, odd, "experiment_runs")
    log_df = read_table(spark, odd, "metric_log")
    assert_same_rows(
        workspace.table("experiment_runs").read().drop("metrics"),
        runs_df.drop("metrics"),
    )
    assert_same_rows(
        workspace.table("metric_log_quarantine").read(),
        log_df.where("run_id = 'unknown'"),
    )


def test_metric_merge_inserts_runs_missing_from_target(spark, workspace, tmp_path):
    tables = made_up.edge_case_tables()
    runs = tables["experiment_runs"]
    metric_log = tables["metric_log"]
    source = made_up.write_source(tmp_path, metric_log=metric_log)
    Tracker(workspace).record(Run(run_id="trained here"))
    for new_runs in (runs[::2], runs[1::2]):
        made_up.add_file(tmp_path, "experiment_runs", new_runs)
        experiments.merge_metric_log(spark, source, workspace.namespace)
    stored_run_ids = [
        run.run_id for run in workspace.table("experiment_runs").read().collect()
    ]
    assert sorted(stored_run_ids) == sorted(
        ["trained here", *(run["run_id"] for run in runs)]
    )
    assert {
        row.run_id for row in workspace.table("metric_log_quarantine").read().collect()
    } == {"unknown"}


def _add_version(source_dir, version_number: str) -> None:
    version = {
        **made_up.versions()[0],
        "model_path": f"models/new{version_number}",
        "model_version": version_number,
    }
    made_up.add_file(source_dir, "model_versions", [version])


def test_conflicting_source_version_is_assigned_next_number_once(
    spark, workspace, tmp_path
):
    source = made_up.write_source(tmp_path)
    assert (
        Registry.in_workspace(workspace, source)
        .register("wine_model", "own", made_up.make_alcohol_model(9))
        .number
        == 11
    )
    for version_number in ("11", "12"):
        _add_version(tmp_path, version_number)
    for _ in range(2):
        versions_df = Registry.of(spark, source, workspace.namespace).versions(
            "wine_model"
        )
    added = (
        versions_df.where("int(model_version) > 10")
        .select("model_version", "model_path")
        .collect()
    )
    assert sorted(map(tuple, added)) == [
        ("11", "runs/own/model"),
        ("12", "models/new12"),
        ("13", "models/new11"),
    ]


def test_backfill_overwrites_covered_days_and_preserves_others(
    spark, workspace, tmp_path
):
    for name, values in {"before": [GOOD, b"{", GOOD], "after": [b"{", GOOD]}.items():
        records = [
            record(day, value, record_ts=START + timedelta(days=day))
            for day, value in enumerate(values)
        ]
        source = made_up.write_source(tmp_path / name, source_topic=records)
        scored_df = batch_scoring.backfill_topic_probabilities(
            spark, source, workspace.namespace
        )
    quarantine_df = workspace.table("topic_probabilities").quarantine.read()
    assert [
        sorted(row.record_offset for row in df.collect())
        for df in (scored_df, quarantine_df)
    ] == [[1, 2], [0]]


def test_each_append_uses_next_batch_id(spark, odd, workspace):
    for _ in range(2):
        scored_df = batch_scoring.append_scored_batch(spark, odd, workspace.namespace)
    batch_sizes = dict(scored_df.groupBy("batch_id").count().collect())
    assert sorted(batch_sizes) == [0, 1, 5, 6, 7] and batch_sizes[6] == batch_sizes[7]
    quarantined_count = (
        workspace.table("scored_output_quarantine").read().where("batch_id = 7").count()
    )
    assert (
        batch_sizes[7] + quarantined_count
        == read_table(spark, odd, "inference_samples").count()
    )


def test_refresh_replaces_existing_predictions_table(spark, odd, workspace):
    workspace.table("predictions").create(spark.range(3).toDF("stale"))
    refreshed_df = batch_scoring.refresh_predictions_table(
        spark, odd, workspace.namespace
    )
    assert refreshed_df.columns == [
        "sample_id",
        *FEATURES,
        "prediction",
        "model_version",
    ]


def test_signature_reorders_and_casts_columns_and_rejects_missing_ones(spark):
    columns = [
        f"{i} AS {name.upper()}" if i % 2 else f"' {i}' AS {name}"
        for i, name in enumerate(FEATURES)
    ]
    df = spark.sql(f"SELECT 'extra' AS lot, {', '.join(reversed(columns))}")
    assert WINE_SIGNATURE.enforce(df).first().features == tuple(map(float, range(12)))
    with pytest.raises(SchemaMismatch, match="alcohol"):
        WINE_SIGNATURE.enforce(df.drop("alcohol"))


def test_models_exceeding_node_limit_are_evaluated_in_multiple_passes(spark, odd):
    models_per_pass = []

    def get_thresholds(models):
        models_per_pass.append(len(models))
        rows = [
            {"model_no": i, "threshold": model.trees[0][0].threshold}
            for i, model in enumerate(models)
        ]
        return create_local_df(spark, rows, "model_no int, threshold double")

    results_df = evaluate_versions(
        read_table(spark, odd, "model_versions"), get_thresholds, max_nodes=21
    )
    threshold_by_version = {
        row.model_version: row.threshold for row in results_df.collect()
    }
    assert threshold_by_version == {"9": 10, "10": 11, "2": 12, "77": 9}
    assert models_per_pass == [3, 1]
