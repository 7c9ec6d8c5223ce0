"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from scoreflow.cli import JOBS
from scoreflow.operators.events import select_accepted, check_events, sort_out
from scoreflow.operators.scoring import with_predictions
from scoreflow.partitioning import coalesce_scan, repartition_if_few_splits
from scoreflow.session import session_setting
from scoreflow.sources.tables import read_table
from scoreflow.streaming.scorers import row_scorer
from scoreflow.wine import FEATURES
from tests import made_up

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.debug.maxToStringFields", "1000"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        yield


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_max_method_size(df: DataFrame) -> int:
    return max(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")),
        )
    )


def test_event_scoring_avoids_shuffle_and_parses_json_once(spark, odd):
    records_df = sort_out(
        check_events(read_table(spark, odd, "source_topic")), ["features", *FEATURES]
    )
    plan = get_explain_output(
        with_predictions(select_accepted(records_df), made_up.make_alcohol_model(11))
    )
    assert "Exchange" not in plan
    assert plan.count("from_json(") == plan.count("ArrowEvalPython") == 1
    assert get_max_method_size(records_df) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "job",
    [
        "align_endpoint_responses",
        "best_trial_per_search",
        "classification_metrics",
        "compare_endpoint_with_model",
        "compare_model_versions",
        "decode_topic_events",
        "enforce_model_signature",
        "event_field_census",
        "feature_drift",
        "model_auc_exact",
        "rejected_training_values",
        "request_payloads_split",
        "roc_and_precision_curve",
        "scored_batch_summary",
        "split_train_test",
    ],
)
def test_plan_has_no_single_partition_or_row_at_a_time_operators(spark, odd, job):
    result_df = JOBS[job](spark, odd)
    plan = get_explain_output(result_df)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )
    assert plan.count("ArrowEvalPython") <= 1
    assert get_max_method_size(result_df) < MAX_JIT_METHOD_BYTES


def test_row_scorer_avoids_shuffle_and_parses_json_once(spark, odd):
    scorer = row_scorer(
        read_table(spark, odd, "inference_samples").schema,
        made_up.make_alcohol_model(11),
        FEATURES,
    )
    records_df = sort_out(
        scorer.check(read_table(spark, odd, "source_topic")),
        ["features", *scorer.needs],
    )
    plan = get_explain_output(scorer.score(select_accepted(records_df)))
    assert "Exchange" not in plan
    assert plan.count("from_json(") == plan.count("ArrowEvalPython") == 1


def test_explain_predictions_does_not_join_samples_with_background_data(spark, odd):
    plan = get_explain_output(JOBS["explain_predictions"](spark, odd))
    assert not re.search("Exchange|Join|CartesianProduct", plan)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_top_runs_applies_window_group_limit_before_shuffle(spark, odd):
    _, before_shuffle = get_explain_output(JOBS["top_runs"](spark, odd)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("align_endpoint_responses", "EqualTo(status_code,200)"),
        ("compare_endpoint_with_model", "EqualTo(status_code,200)"),
        ("answer_failed_calls", "length_mismatch"),
    ],
)
def test_endpoint_calls_are_filtered_before_bodies_are_shuffled(
    spark, empty, job, condition
):
    assert (
        condition in get_explain_output(JOBS[job](spark, empty)).split("Exchange")[-1]
    )


def test_exact_split_does_not_rescan_samples(spark, odd):
    assert "FileScan" not in get_explain_output(JOBS["split_train_test"](spark, odd))


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("tuning_gain_per_experiment", "params"),
        ("producer_lag_percentiles", "record_key"),
        ("enforce_model_signature", "response_body"),
    ],
)
def test_unused_columns_are_pruned(spark, odd, job, unread):
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_explain_output(JOBS[job](spark, odd))
    )
    assert unread not in read_schema


def test_scan_with_one_split_per_core_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_few_splits(df, "id") is df


def test_single_file_is_repartitioned_unless_tiny(spark, medium, tmp_path):
    tiny = made_up.write_source(
        tmp_path / "with space", source_topic=[made_up.record(1, made_up.GOOD)]
    )
    partition_counts = [
        repartition_if_few_splits(
            read_table(spark, source, "source_topic"), "record_offset"
        ).rdd.getNumPartitions()
        for source in (tiny, medium)
    ]
    assert partition_counts[0] == 1 < partition_counts[1]


def test_many_splits_are_coalesced_without_shuffle(spark):
    coalesced_df = coalesce_scan(spark.range(1_000, numPartitions=500))
    assert (
        30 < coalesced_df.rdd.getNumPartitions() < 100
        and "Exchange" not in get_explain_output(coalesced_df)
    )
