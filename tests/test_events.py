"""Tests for event encoding, decoding and validation, using Python's JSON parser as the reference."""

import json
import math
import random
import re
from collections import Counter

import pytest

from scoreflow.operators.events import check_events
from scoreflow.plans.monitoring import event_field_census
from scoreflow.plans.topic_events import (
    decode_topic_events,
    publish_scored_table,
    publish_test_events,
    quarantine_topic_records,
)
from scoreflow.sources.tables import read_table
from scoreflow.sources.topics import RECORD_COLUMNS, RECORD_ID
from scoreflow.wine import FEATURES, JSON_NAMES, PREDICTION_COLUMN
from tests import brute_force, made_up
from tests.compare import assert_same_rows, rows_of
from tests.made_up import GOOD, make_event


def event_with_member(member_json: str) -> bytes:
    return GOOD[:-1] + b"," + member_json.encode() + b"}"


# Synthetic payloads, most of them deliberately malformed.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" \t\r\n",
        b"\x0c",
        b"null",
        b"7",
        b'"x"',
        b"{}",
        b"[]",
        b"\xef\xbb\xbf" + GOOD,
    ),
    *(
        GOOD + suffix
        for suffix in (
            b"\n",
            b" x",
            b"]",
            b",",
            GOOD,
            b"," + GOOD,
            b'],"closed":true}',
            b'"',
        )
    ),
    *(
        GOOD + suffix
        for suffix in (
            b'],"x":[',
            b'],"x":[1,2',
            b',{}],"x":[',
            b',{"closed":"yes"}]}',
            b",null]}",
        )
    ),
    *(
        b"[" + GOOD + b"]",
        json.dumps(GOOD.decode()).encode(),
        GOOD.replace(b'"', b"'"),
        GOOD.lower(),
    ),
    *(
        GOOD.replace(b"12.5", bad)
        for bad in (b"\xc3", b"\xed\xa0\x80", b"1\t", b"\\q", b"\\u0031")
    ),
    *(
        event_with_member(f'"alcohol":{value}')
        for value in [
            *("7.40", "1E2", "-0", "-0.0", "1e999", "1" * 1_200),
            *("01", "1.", ".5", "+1", "NaN", "true", "null"),
            *(
                '{"v": 7.40, "w" : [ ]}',
                '[ 1e0,"]" ,{"alcohol":[]} ]',
                '{"a":1,"a":2}',
                '"{\\"v\\": 1}"',
            ),
        ]
    ),
    *(
        event_with_member(f'"is_red":{value}')
        for value in [
            "1",
            "0.50",
            "1e999",
            '"1.0"',
            '"NaN"',
            '"1:"',
            '""',
            "true",
            "null",
            '{"a":1,"a":2}',
        ]
    ),
    *(
        event_with_member(member_json)
        for member_json in [
            *(
                '"\\u0061lcohol":"9"',
                '"x":{"alcohol":"9"}',
                '"":1',
                '":alcohol":1',
                "1:2",
                '"x":[1,]',
            ),
            *(
                '"pH":[1],"pH":"[2]"',
                '"pH":"[2]","pH":[ 1]',
                '"x":{"pH":[0]},"pH":"["',
                '"fault":"x"',
            ),
            '"note":"' + '\\"' * 50_000 + '"',
            *(
                '"alcohol":[ 9 ],"\\u0061lcohol":[ 1, 2 ]',
                '"\\u0070H" : { "a" : "}" }',
                '"closed":"yes"',
            ),
            '"pH":' + "[ " * 300 + " ]" * 300,
            '"x":' + "[" * 40 + "]" * 40 + ',"pH":[1]',
        ]
    ),
    *(make_event(ph=text) for text in made_up.EDGE_CASE_TEXTS),
    *(
        make_event(processingTime=timestamp)
        for timestamp in [
            *(f"2025-03-01T08:15:00.250{zone}" for zone in ("Z", "+02:00", "-00:30")),
            *(
                f"2025-03-01T08:15:00.250{bad_zone}"
                for bad_zone in ("", "+0200", "z", "Z\n")
            ),
            *(
                "2025-02-30T08:15:00.250Z",
                "2025-03-01T24:00:00.000Z",
                "2025-03-01T08:15:60.000Z",
            ),
            *(
                "2025-03-01T08:15:00Z",
                "2025-03-01T08:15:00.250000Z",
                "2025-03-01 08:15:00.250Z",
                17,
            ),
        ]
    ),
]


def generate_mutated_events(count: int) -> list[bytes]:
    """Generate events with a few random bytes inserted, replaced or removed."""
    rng = random.Random(0)
    spaced_json = json.dumps(
        {**json.loads(GOOD), "pH": 3.1, "density": {"v": [1.5, None]}}
    ).encode()
    originals = [
        make_event(processingTime="2025-03-01T08:15:00.250Z"),
        event_with_member('"x":[true,-1e5]'),
        spaced_json,
    ]
    payloads = []
    for _ in range(count):
        payload = bytearray(rng.choice(originals))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload[offset : offset + rng.randint(0, 1)] = rng.sample(
                b'{}[]",:\\ .-e01\n', rng.randint(0, 2)
            )
        payloads.append(bytes(payload))
    return payloads


def generate_events_with_trailing_tokens(count: int) -> list[bytes]:
    """Generate payloads consisting of a valid event followed by random tokens."""
    rng = random.Random(1)
    tokens = [
        b"]",
        b"],",
        b"[",
        b"}",
        b",",
        b",{}",
        b'"x":',
        b'"x":[',
        b'"items":[',
        b'{"closed":"yes"}',
        b"1",
        b" ",
    ]
    return [
        GOOD + b"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)
    ]


PAYLOADS = (
    EDGE_CASE_PAYLOADS
    + generate_mutated_events(6_000)
    + generate_events_with_trailing_tokens(3_000)
)


@pytest.fixture(scope="module")
def corrupted(tmp_path_factory) -> str:
    records = [
        made_up.record(offset, payload) for offset, payload in enumerate(PAYLOADS)
    ]
    return made_up.write_source(
        tmp_path_factory.mktemp("corrupted"), source_topic=records
    )


@pytest.mark.parametrize("source", ["corrupted", "medium"])
def test_lenient_decoding_preserves_raw_field_values(spark, request, source):
    source_dir = request.getfixturevalue(source)
    expected = [
        {
            **{name: record[name] for name in RECORD_ID},
            "event_key": record["record_key"] and record["record_key"].decode(),
            **brute_force.decode_event(record["record_value"]),
        }
        for record in rows_of(read_table(spark, source_dir, "source_topic"))
    ]
    assert_same_rows(decode_topic_events(spark, source_dir), expected)


def test_validation_reports_first_error(spark, corrupted):
    checked_rows = rows_of(check_events(read_table(spark, corrupted, "source_topic")))
    assert len(checked_rows) == len(PAYLOADS)
    for row in checked_rows:
        payload = row["record_value"]
        assert (
            row["fault"] and tuple(row["fault"].values())
        ) == brute_force.rejection_reason(payload), payload
        feature_values = brute_force.features(brute_force.decode_event(payload))
        assert brute_force.features(row) == feature_values, payload
        assert row["features"] == (
            None if None in feature_values else dict(zip(FEATURES, feature_values))
        ), payload
        assert row["valid"] == (row["fault"] is None)


def test_field_counts_use_last_occurrence_of_duplicate_keys(spark, corrupted):
    expected = Counter(
        (name, brute_force.json_type(field_value))
        for payload in PAYLOADS
        for name, (field_value, _) in (
            brute_force.parse_json_fields(payload) or {}
        ).items()
    )
    field_counts = event_field_census(spark, corrupted).collect()
    assert {
        (row.member_name, row.json_type): row.record_count for row in field_counts
    } == expected


def test_each_record_is_valid_or_quarantined_unchanged(spark, odd, workspace):
    quarantine_topic_records(spark, odd, workspace.namespace)
    records_df = read_table(spark, odd, "source_topic")
    valid_table = workspace.table("valid_events")
    invalid_df = records_df.join(valid_table.read(), list(RECORD_ID), "left_anti")
    assert_same_rows(valid_table.quarantine.read().select(*RECORD_COLUMNS), invalid_df)
    assert valid_table.read().count() + invalid_df.count() == records_df.count()


def expected_event(row: dict, fields: list[str]) -> str:
    payload = {
        JSON_NAMES.get(name, name): row[name]
        for name in fields
        if row[name] is not None
    }
    if not math.isfinite(payload.get("is_red", 0)):
        payload["is_red"] = json.dumps(payload["is_red"])
    payload["processingTime"] = "2025-04-01T00:00:00.250Z"
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("source", ["odd", "medium", "empty"])
@pytest.mark.parametrize(
    ("job", "table", "fields"),
    [
        (publish_test_events, "inference_samples", FEATURES),
        (publish_scored_table, "scored_wines", (*FEATURES, PREDICTION_COLUMN)),
    ],
)
def test_every_row_is_published_as_compact_json(
    spark, request, source, job, table, fields
):
    source_dir = request.getfixturevalue(source)
    published_df = job(spark, source_dir)
    messages = published_df.collect()
    expected = [
        expected_event(row, fields)
        for row in rows_of(read_table(spark, source_dir, table))
    ]
    assert sorted(message.event_value for message in messages) == sorted(expected)
    keys = {message.event_key for message in messages}
    assert len(keys) == len(messages) and all(
        re.fullmatch("[0-9a-f]{32}", key) for key in keys
    )
    assert sorted(published_df.collect()) == sorted(messages)
