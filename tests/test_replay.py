"""Tests for repairing and replaying quarantined records. The corrupt events are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from scoreflow.operators.repairs import DEFAULT_REPAIRS, decode_once
from scoreflow.plans import live_scoring, stages
from scoreflow.session import create_local_df
from scoreflow.sources.tables import ensure_namespace, namespace_location, read_table
from scoreflow.sources.topics import source_topic
from scoreflow.streaming.batches import BatchTable
from scoreflow.wine import PREDICTION_COLUMN
from scoreflow.workspace import Workspace
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_of
from tests.made_up import GOOD, POOR, record

LOWERCASE_KEY_EVENT = GOOD.replace(b'"pH"', b'"ph"')


def double_encode(value: bytes) -> bytes:
    return json.dumps(value.decode()).encode()


def expected_repaired_payload(value: bytes | None) -> bytes | None:
    try:
        if isinstance(decoded := json.loads((value or b"").decode()), str):
            value = decoded.encode()
    except ValueError:
        return value
    fields = brute_force.parse_json_fields(value) or {}
    if "ph" not in fields or "pH" in fields:
        return value
    pairs = (
        f"{json.dumps('pH' if name == 'ph' else name)}:{text}"
        for name, (_, text) in fields.items()
    )
    return f"{{{','.join(pairs)}}}".encode()


def outcomes(result_df) -> dict[int, tuple[str, str | None]]:
    rows = result_df.collect()
    assert len({row.record_offset for row in rows}) == len(rows)
    return {row.record_offset: (row.outcome, row[PREDICTION_COLUMN]) for row in rows}


def test_each_repair_rule_is_applied_once_and_only_at_top_level(spark):
    expected_repairs = {
        b' "a\\u00e9\\"" ': 'aé"'.encode(),
        b'""': b"",
        double_encode(double_encode(b"{}")): double_encode(b"{}"),
        double_encode(b'{"ph":3.10}'): b'{"pH":3.10}',
        b'{"\\u0070h":"[1]","x":{"ph":1,"pH":2},"ph":null}': b'{"pH":"[1]","x":{"ph":1,"pH":2},"pH":null}',
    }
    unchanged = [
        None,
        b"",
        b'"\xff"',
        b'"a" x',
        b'"a","b"',
        b'"\\q"',
        b'"a\nb"',
        b"'a'",
        b"7",
        b'["a"]',
        b'{"ph":1',
    ]
    unchanged += [b'{"ph":1,"pH":null}', b'{"x":{"ph":1}}', b'{"PH":1}', b'[{"ph":1}]']
    values_df = create_local_df(
        spark,
        [{"value": value} for value in (*expected_repairs, *unchanged)],
        "value binary",
    )
    actual_rows = rows_of(
        values_df.withColumn("mended", DEFAULT_REPAIRS(F.col("value")))
    )
    assert {
        row["value"]: row["mended"] for row in actual_rows
    } == expected_repairs | dict(zip(unchanged, unchanged))


def test_recovered_records_score_the_same_as_pre_repaired_records(
    spark, medium, tmp_path
):
    records = rows_of(read_table(spark, medium, "source_topic"))
    repaired_source = made_up.write_source(
        tmp_path,
        source_topic=[
            {**row, "record_value": expected_repaired_payload(row["record_value"])}
            for row in records
        ],
        model_versions=rows_of(read_table(spark, medium, "model_versions")),
    )
    result_df = live_scoring.replay_quarantined_events(spark, medium)
    expected_df = live_scoring.replay_quarantined_events(
        spark, repaired_source, repair=lambda value: value
    )
    assert_same_rows(result_df.drop("outcome"), expected_df.drop("outcome"))
    counts = dict(result_df.groupBy("outcome").count().collect())
    assert counts["scored"] == sum(
        brute_force.rejection_reason(row["record_value"]) is None for row in records
    )
    assert (
        counts["recovered"]
        and counts["quarantined"]
        and sum(counts.values()) == len(records)
    )


def test_interrupted_replay_completes_and_stream_resumes(spark, workspace, tmp_path):
    values = [
        GOOD,
        double_encode(POOR),
        LOWERCASE_KEY_EVENT,
        None,
        double_encode(b"junk"),
    ]
    source = made_up.write_source(
        tmp_path,
        source_topic=[record(offset, value) for offset, value in enumerate(values)],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "revise", lambda *_: 1 / 0)
        live_scoring.replay_quarantined_events(
            spark, source, workspace.namespace, repair=decode_once
        )
    made_up.add_file(
        tmp_path,
        "source_topic",
        [record(5, double_encode(LOWERCASE_KEY_EVENT)), record(6, POOR)],
    )
    for _ in range(2):
        assert outcomes(
            live_scoring.replay_quarantined_events(spark, source, workspace.namespace)
        ) == {
            0: ("scored", "yes"),
            1: ("recovered", "no"),
            2: ("recovered", "yes"),
            3: ("quarantined", None),
            4: ("quarantined", None),
            5: ("recovered", "yes"),
            6: ("scored", "no"),
        }
    table = workspace.table("repaired_events")
    assert {row["record_value"] for row in rows_of(table.quarantine.read())} == {
        None,
        double_encode(b"junk"),
    }
    assert set(BatchTable.existing(table).batch_sizes()) == {-2, -1, 0, 1}


def test_quarantine_excludes_recovered_records_in_new_catalog(
    spark, workspace, tmp_path
):
    source = made_up.write_source(
        tmp_path,
        source_topic=[
            record(0, LOWERCASE_KEY_EVENT),
            record(1, b"junk"),
            record(2, GOOD),
        ],
    )
    live_scoring.score_topic_to_table(spark, source, workspace.namespace)
    stages.replay_quarantine(
        spark, f"{source}/model_versions.parquet", workspace.table("scored_events").name
    )
    ensure_namespace(
        spark,
        f"{workspace.namespace}_again",
        namespace_location(spark, workspace.namespace),
    )
    reopened = Workspace.open(spark, f"{workspace.namespace}_again")
    live_scoring.score_topic_to_table(spark, source, reopened.namespace)
    (audit,) = live_scoring.reconcile(
        source_topic(spark, source).read(), reopened.table("scored_events")
    ).collect()
    assert (audit.scored_rows, audit.quarantined_rows, audit.unaccounted) == (2, 1, 0)
