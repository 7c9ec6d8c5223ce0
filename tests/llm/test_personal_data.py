"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreflow.llm.personal_data import (
    IDENTIFIER_KINDS,
    find_identifiers,
    mask_identifiers,
    with_identifiers,
)
from scoreflow.llm.queries import personal_data
from scoreflow.llm.transducers import OBFUSCATION_PREFILTER_PATTERN
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import documents, create_documents_df, read_table_rows

OBFUSCATIONS = [
    ("jane [at] example [dot] org", "email", "jane@example.org"),
    ("jane(AT)example(.)org", "email", "jane@example.org"),
    ("jane_at_example_dot_org", "email", "jane@example.org"),
    ("jane dot roe at example dot org", "email", "jane.roe@example.org"),
    ("jane.roe at example.org", "email", "jane.roe@example.org"),
    ("jane @ example . org", "email", "jane@example.org"),
    ("jаnе＠exam\u200bple．org", "email", "jane@example.org"),
    ("192[.]0[.]2[.]1", "ip", "192.0.2.1"),
    ("192 dot 0 dot 2 dot 1", "ip", "192.0.2.1"),
    ("one nine two dot zero dot two dot one", "ip", "192.0.2.1"),
    ("４１１１ １１１１ １１１１ 𝟏𝟏𝟏𝟏", "card", "4111 1111 1111 1111"),
    ("4lll 1111 1l11 1111", "card", "4111 1111 1111 1111"),
    ("Four one one one, 1111 1111 one-one-one-one", "card", "4111111111111111"),
    ("plus one two oh two five five five zero one four three", "phone", "+12025550143"),
    ("+vier neun drei null fünf fünf fünf null eins zwei", "phone", "+4930555012"),
]

_PIECES = [
    *"ab.@-_+ ()019",
    "255",
    "4111111111111111",
    " at ",
    " dot ",
    "[at]",
    "(.)",
    "one ",
    "plus ",
    "０",
    "\u200b",
]
mixed_texts = st.lists(st.sampled_from(_PIECES), max_size=30).map("".join)


@pytest.mark.parametrize(("written", "kind", "value"), OBFUSCATIONS)
def test_obfuscated_identifier_maps_to_original_offsets(written, kind, value):
    prefix = "😀 ﬁrst\u200b, two three words: "
    span = (len(prefix), len(prefix) + len(written))
    assert find_identifiers(f"{prefix}{written}; thanks") == [
        (kind, *span, value, True)
    ]
    assert pc.match_substring_regex(
        pa.scalar(written), OBFUSCATION_PREFILTER_PATTERN
    ).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "find us at example.org today",
        "one or two at a time. Dot the i",
        "version 1.2.3 at 9.30",
        "look at this",
    ],
)
def test_prose_produces_no_false_positives(text):
    assert find_identifiers(text) == []


@pytest.mark.parametrize(
    "text", ["Write at jane@example.org", "Seen at 192.0.2.1", "one 4111111111111111"]
)
def test_words_adjacent_to_plain_identifier_produce_no_extra_matches(text):
    assert [is_obfuscated for *_, is_obfuscated in find_identifiers(text)] == [False]


@settings(max_examples=600, deadline=None)
@given(mixed_texts)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_identifiers(text)
    assert [
        span[:3] for span in spans if not span[4]
    ] == brute_force.find_plain_identifiers(text)
    assert all(0 <= start < end <= len(text) for _, start, end, *_ in spans)
    assert (
        not spans
        or pc.match_substring_regex(
            pa.scalar(text), OBFUSCATION_PREFILTER_PATTERN
        ).as_py()
    )


def test_detects_adjacent_email_addresses():
    assert [span[1:3] for span in find_identifiers("a@b.c_d@e.f")] == [(0, 5), (5, 11)]


@pytest.mark.parametrize(
    "unit", ["a", "7", "0.", "a.", " ", "one ", "a dot ", "a at ", "+1", "-"]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_identifiers(unit * 50_000 + "@")
    assert time.process_time() - start_time < 10


def test_with_identifiers_overwrites_output_column_and_preserves_others(spark):
    docs = create_documents_df(
        spark, documents("jane [at] example.org", None)
    ).withColumn("identifiers", F.lit(1))
    rows = with_identifiers(docs).orderBy("doc_id").collect()
    assert [(row.source, len(row.identifiers)) for row in rows] == [
        ("web", 1),
        ("web", 0),
    ]


def test_masking_preserves_surrounding_text_and_offsets(spark):
    docs = create_documents_df(
        spark, documents("é a [at] b.org, 192.0.2.1!", "nothing", None)
    )
    masked = [row.text for row in mask_identifiers(docs).orderBy("doc_id").collect()]
    assert masked == ["é ************, *********!", "nothing", ""]


def test_report_matches_reference_patterns(spark, any_source):
    expected = []
    for doc in read_table_rows(any_source):
        spans = brute_force.find_plain_identifiers(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in IDENTIFIER_KINDS
        }
        digest = brute_force.sha256(serialized.encode())
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": serialized,
                "n_disguised": 0,
            }
        )
    assert_same_rows(personal_data(spark, any_source), expected)
