"""Tests for the scoring and publishing streams: results, restarts, crash recovery and pluggable scorers."""

import json
import math
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from scoreflow.models.registry import Registry
from scoreflow.operators.responders import model_responder, score_by_requests
from scoreflow.plans import live_scoring
from scoreflow.plans.relay import Relay
from scoreflow.plans.sql import load_statement
from scoreflow.plans.topic_events import publish_scored_table
from scoreflow.session import session_setting
from scoreflow.sources import tables
from scoreflow.sources.tables import SchemaMismatch, read_table
from scoreflow.sources.topics import RECORD_COLUMNS, RECORD_ID, source_topic
from scoreflow.streaming import scoring
from scoreflow.streaming.scorers import model_scorer
from scoreflow.streaming.scoring import score_topic
from scoreflow.wine import FEATURES, PREDICTION_COLUMN
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.crashes import crash_after_writing
from tests.made_up import GOOD, POOR, record


def latest(spark, source: str):
    return Registry.of(spark, source).latest("wine_model")


def expected_predictions(source: str):
    return run_sql(load_statement("relay_predictions"), source).drop_columns(
        "source_key"
    )


@pytest.mark.parametrize("source", ["medium", "odd", "empty"])
def test_each_record_is_scored_or_quarantined(spark, request, workspace, source):
    source_dir = request.getfixturevalue(source)
    model = latest(spark, source_dir).model
    scored = []
    quarantined = []
    for source_row in rows_of(read_table(spark, source_dir, "source_topic")):
        if brute_force.rejection_reason(source_row["record_value"]):
            quarantined.append(source_row)
            continue
        row = {
            **source_row,
            **brute_force.decode_event(source_row["record_value"]),
            "batch_id": 0,
        }
        row[PREDICTION_COLUMN] = (
            "yes" if brute_force.margin(model, brute_force.features(row)) > 0 else "no"
        )
        scored.append(
            {
                name: row[name]
                for name in (*RECORD_ID, *FEATURES, PREDICTION_COLUMN, "batch_id")
            }
        )
    assert_same_rows(
        live_scoring.score_topic_to_table(spark, source_dir, workspace.namespace),
        scored,
    )
    assert_same_rows(
        workspace.table("scored_events").quarantine.read().select(*RECORD_COLUMNS),
        quarantined,
    )


def test_restart_processes_exactly_the_unread_records(spark, workspace, tmp_path):
    source = made_up.write_source(tmp_path, source_topic=[record(1, GOOD)])

    def run_stream() -> list[tuple]:
        scored_df = live_scoring.score_topic_to_table(
            spark, source, workspace.namespace
        )
        return sorted(
            map(
                tuple,
                scored_df.select(
                    "record_offset", PREDICTION_COLUMN, "batch_id"
                ).collect(),
            )
        )

    assert run_stream() == run_stream() == [(1, "yes", 0)]
    made_up.add_file(tmp_path, "source_topic", [record(2, b"heartbeat")])
    assert run_stream() == [(1, "yes", 0)]
    made_up.add_file(tmp_path, "source_topic", [record(3, POOR)])
    assert run_stream() == [(1, "yes", 0), (3, "no", 2)]


def test_file_backlog_is_read_in_bounded_batches_by_default(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", 1)
    source = made_up.write_source(tmp_path, source_topic=[record(1, GOOD)])
    made_up.add_file(tmp_path, "source_topic", [record(2, POOR)])
    scored_df = live_scoring.score_topic_to_table(spark, source)
    assert sorted(row.batch_id for row in scored_df.collect()) == [0, 1]


def test_stream_resumes_when_tables_are_missing_from_catalog(
    spark, workspace, tmp_path
):
    source = made_up.write_source(tmp_path, source_topic=[record(1, GOOD)])
    live_scoring.score_topic_to_table(spark, source, workspace.namespace)
    made_up.add_file(tmp_path, "source_topic", [record(2, POOR)])
    new_namespace = f"{workspace.namespace}_again"
    tables.ensure_namespace(
        spark, new_namespace, tables.namespace_location(spark, workspace.namespace)
    )
    scored_df = live_scoring.score_topic_to_table(spark, source, new_namespace)
    assert sorted((row.record_offset, row.batch_id) for row in scored_df.collect()) == [
        (1, 0),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "crash_at", ["batch_id=1", "quarantine/batch_id=1", "topics/predictions"]
)
def test_no_records_are_lost_or_duplicated_when_either_stream_crashes(
    spark, odd, workspace, crash_at
):
    topic = source_topic(spark, odd)
    relay = Relay(workspace, topic, workspace.topic("predictions"))
    version = latest(spark, odd)
    with crash_after_writing(crash_at):
        relay.score(version, max_records=80)
        relay.publish()
    relay.publish()
    relay.score(version, max_records=80)
    relay.publish()
    assert_same_rows(
        relay.published(), run_sql(load_statement("relay_predictions"), odd)
    )
    audit_df = live_scoring.reconcile(
        topic.scan(), workspace.table("traced_predictions")
    )
    assert {row.unaccounted for row in audit_df.collect()} == {0}


def test_reconcile_detects_missing_and_unexpected_records(spark, workspace, tmp_path):
    scored_source = made_up.write_source(
        tmp_path / "a", source_topic=[record(1, GOOD), record(2, None)]
    )
    other_source = made_up.write_source(
        tmp_path / "b", source_topic=[record(1, GOOD), record(7, GOOD)]
    )
    live_scoring.score_topic_to_table(spark, scored_source, workspace.namespace)
    records_df = source_topic(spark, other_source).read()
    (row,) = live_scoring.reconcile(
        records_df, workspace.table("scored_events")
    ).collect()
    assert (row.record_count, row.next_offset, row.unaccounted) == (2, 8, 2)


def test_resuming_table_requires_same_checkpoint_and_schema(spark, odd, workspace):
    topic = source_topic(spark, odd)
    table = workspace.table("scored")
    version = latest(spark, odd)
    score_topic(topic, model_scorer(version), table, workspace.checkpoint("first"))
    with pytest.raises(ValueError, match="another checkpoint"):
        score_topic(topic, model_scorer(version), table, workspace.checkpoint("second"))
    with pytest.raises(SchemaMismatch):
        score_topic(
            topic,
            model_scorer(version, explain=True),
            table,
            workspace.checkpoint("first"),
        )


@pytest.mark.parametrize("source", ["small", "odd", "empty"])
def test_backlog_is_drained_in_bounded_batches_in_offset_order(
    spark, request, workspace, source
):
    source_dir = request.getfixturevalue(source)
    for _ in range(2):
        scored_df = live_scoring.score_backlog_in_bounded_batches(
            spark, source_dir, workspace.namespace
        )
    assert_same_rows(scored_df.drop("batch_id"), expected_predictions(source_dir))
    quarantine_df = workspace.table("scored_backlog").quarantine.read()
    id_columns = [*RECORD_ID, "batch_id"]
    consumed = sorted(
        scored_df.select(id_columns).union(quarantine_df.select(id_columns)).collect()
    )
    assert all(
        size <= math.ceil(len(consumed) / 4)
        for size in Counter(row.batch_id for row in consumed).values()
    )
    assert consumed == sorted(
        consumed, key=lambda row: (row.partition_no, row.batch_id)
    )


def test_backlog_ingests_new_records_each_run_and_rejects_out_of_order_offsets(
    spark, workspace, tmp_path
):
    source = made_up.write_source(
        tmp_path, source_topic=[record(offset, GOOD) for offset in (10, 12, 14)]
    )
    live_scoring.score_backlog_in_bounded_batches(
        spark, source, workspace.namespace, max_records=2
    )
    made_up.add_file(
        tmp_path, "source_topic", [record(15, GOOD), record(3, GOOD, partition_no=1)]
    )
    scored_df = live_scoring.score_backlog_in_bounded_batches(
        spark, source, workspace.namespace, max_records=2
    )
    consumed = sorted((row.record_offset, row.batch_id) for row in scored_df.collect())
    assert consumed == [(3, 2), (10, 0), (12, 0), (14, 1), (15, 2)]
    made_up.add_file(tmp_path, "source_topic", [record(11, GOOD)])
    with pytest.raises(ValueError, match="must rise"):
        live_scoring.score_backlog_in_bounded_batches(
            spark, source, workspace.namespace
        )


def test_main_job_splits_large_file_into_batches_and_resumes_without_limit(
    spark, small, workspace
):
    live_scoring.score_topic_to_table(
        spark, small, workspace.namespace, max_records=400
    )
    scored_df = live_scoring.score_topic_to_table(spark, small, workspace.namespace)
    assert_same_rows(
        scored_df.select(*RECORD_ID, PREDICTION_COLUMN), expected_predictions(small)
    )
    assert {row.batch_id for row in scored_df.collect()} == {0, 1, 2}


@pytest.mark.parametrize(
    ("source", "max_rows"), [("medium", 500), ("odd", 30), ("empty", 500)]
)
def test_request_size_is_bounded_and_predictions_align_with_rows(
    spark, request, source, max_rows
):
    source_dir = request.getfixturevalue(source)
    scored_df = live_scoring.stream_score_through_requests(
        spark, source_dir, max_rows=max_rows
    )
    assert_same_rows(
        scored_df.drop("request_id", "row_pos"), expected_predictions(source_dir)
    )
    positions_by_request = defaultdict(list)
    for row in scored_df.collect():
        positions_by_request[row.request_id].append(row.row_pos)
    assert all(
        sorted(pos) == list(range(len(pos))) and len(pos) <= max_rows
        for pos in positions_by_request.values()
    )


def test_requests_are_filled_to_max_rows_with_sparse_keys(spark):
    features = ", ".join(f"double(id % 20) AS {name}" for name in FEATURES)
    df = spark.range(120, numPartitions=2).selectExpr(
        "id", "id << 40 AS key", f"struct({features}) AS features"
    )
    responder = model_responder(made_up.make_alcohol_model(11))
    scored = score_by_requests(df, responder, ["key"], max_rows=25).collect()
    assert sorted(Counter(row.request_id for row in scored).values()) == [
        10,
        10,
        25,
        25,
        25,
        25,
    ]
    assert all(
        (row[PREDICTION_COLUMN] == "yes") == (row.id % 20 > 11) for row in scored
    )


def test_only_booleans_numbers_and_nulls_are_valid_predictions(spark):
    df = spark.range(5, numPartitions=1).selectExpr(
        "id", "struct(1D AS alcohol) AS features"
    )
    scored_df = score_by_requests(
        df, lambda _: '{"predictions":[true,false,null,0.0,-2]}', ["id"]
    )
    assert [row[PREDICTION_COLUMN] for row in scored_df.collect()] == [
        "yes",
        "no",
        "no",
        "no",
        "yes",
    ]
    with pytest.raises(PythonException, match="doesn't hold 5 predictions"):
        score_by_requests(
            df, lambda _: '{"predictions":[1,1,"false",1,1]}', ["id"]
        ).collect()


def test_each_request_is_sent_once_and_empty_batch_sends_none(
    spark, workspace, tmp_path
):
    log_dir = tmp_path / "requests"
    log_dir.mkdir()

    def responder(request_body: str) -> str:
        Path(log_dir, uuid.uuid4().hex).write_text(request_body)
        return json.dumps(
            {"predictions": [True] * len(json.loads(request_body)["data"])}
        )

    source = made_up.write_source(tmp_path, source_topic=[record(0, b"heartbeat")])
    live_scoring.stream_score_through_requests(
        spark, source, workspace.namespace, responder=responder
    )
    assert not list(log_dir.iterdir())
    made_up.add_file(tmp_path, "source_topic", [record(1, GOOD), record(2, POOR)])
    live_scoring.stream_score_through_requests(
        spark, source, workspace.namespace, responder=responder
    )
    (payload,) = (json.loads(path.read_text()) for path in log_dir.iterdir())
    assert payload["index"] == [0, 1]
    assert [row[payload["columns"].index("alcohol")] for row in payload["data"]] == [
        12.5,
        9.5,
    ]


@pytest.mark.parametrize("response", ['{"predictions":[]}', '{"error":"busy"}', None])
def test_invalid_response_fails_batch_until_scorer_is_fixed(
    spark, odd, workspace, response
):
    with pytest.raises(StreamingQueryException, match="doesn't hold"):
        live_scoring.stream_score_through_requests(
            spark, odd, workspace.namespace, responder=lambda _: response
        )
    table = workspace.table("requested_predictions")
    assert table.read().isEmpty() and table.quarantine.read().isEmpty()
    resumed_df = live_scoring.stream_score_through_requests(
        spark, odd, workspace.namespace
    )
    assert resumed_df.count() == expected_predictions(odd).num_rows


def test_user_function_defines_its_own_output_columns(spark, odd):
    def flag_high_alcohol(features):
        assert list(features.columns) == list(FEATURES) and features.notna().all(
            axis=None
        )
        return features.assign(strong=features.alcohol > 11, note="checked")[
            ["note", "strong"]
        ]

    scored_df = live_scoring.stream_score_user_function(
        spark,
        odd,
        function=flag_high_alcohol,
        schema="strong boolean, note string",
        is_good="strong",
    )
    assert_same_rows(
        scored_df.where("note = 'checked'").drop("strong", "note"),
        expected_predictions(odd),
    )


def test_user_function_that_drops_rows_fails_stream(spark, odd):
    with pytest.raises(StreamingQueryException, match="the scorer returned"):
        live_scoring.stream_score_user_function(
            spark, odd, function=lambda pdf: pdf.ph.to_frame("score")[1:]
        )


def test_redeliveries_are_deduplicated_across_batches_crashes_and_restarts(
    spark, workspace, tmp_path
):
    first_batch = [
        record(1, GOOD, b"a"),
        record(2, GOOD, b"a"),
        record(3, GOOD),
        record(4, b"{", b"a"),
    ]
    source = made_up.write_source(tmp_path, source_topic=first_batch)
    with crash_after_writing("quarantine/batch_id=0"):
        live_scoring.stream_drop_redeliveries(spark, source, workspace.namespace)
    second_batch = [
        record(5, GOOD, b"a"),
        record(6, POOR, b"a"),
        record(7, GOOD),
        record(8, b"{", b"a"),
    ]
    made_up.add_file(tmp_path, "source_topic", second_batch)
    scored_df = live_scoring.stream_drop_redeliveries(
        spark, source, workspace.namespace
    )
    prediction_counts = Counter(
        (row.event_key, row[PREDICTION_COLUMN]) for row in scored_df.collect()
    )
    assert prediction_counts == {("a", "yes"): 1, ("a", "no"): 1, (None, "yes"): 2}
    assert workspace.table("distinct_events").quarantine.read().count() == 2
    with session_setting(spark, *scoring.ROCKSDB_STATE_STORE):
        assert (
            spark.read.format("statestore")
            .load(workspace.checkpoint("distinct_events"))
            .count()
            == 2
        )


def test_restart_publishes_only_newly_appended_rows(spark, workspace, tmp_path):
    row = {
        **made_up.wine(),
        "batch_id": 0,
        PREDICTION_COLUMN: "yes",
        "appended_at": made_up.START,
    }
    source = made_up.write_source(tmp_path, scored_wines=[row, row])
    before = set(publish_scored_table(spark, source, workspace.namespace).collect())
    made_up.add_file(tmp_path, "scored_wines", [row])
    for _ in range(2):
        after = publish_scored_table(spark, source, workspace.namespace).collect()
    assert len(after) == 3 and before < set(after)
