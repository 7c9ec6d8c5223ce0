import random
from itertools import accumulate
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreflow.llm import suffix_runs
from scoreflow.llm.queries import repeated_passages
from scoreflow.llm.suffix_dedup import remove_duplicate_substrings
from scoreflow.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.brute_force import sha256, remove_duplicate_spans
from tests.llm.made_up import documents, create_documents_df, make_text


def _merge_sorted_runs(runs: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    strings = [string for run in runs for string in run]
    lcp_lengths = [
        len(commonprefix(pair)) for run in runs for pair in zip([b"", *run], run)
    ]
    tails = [string[length:] for string, length in zip(strings, lcp_lengths)]
    order, merged_lcp_lengths = suffix_runs.merge_runs(
        lcp_lengths, tails, list(accumulate(map(len, runs), initial=0))
    )
    return [strings[i] for i in order], merged_lcp_lengths


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.text("ab\0", max_size=6).map(str.encode), min_size=1, max_size=6
        ).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_order_and_lcp_lengths(runs):
    strings, lcp_lengths = _merge_sorted_runs(runs)
    assert strings == sorted(string for run in runs for string in run)
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]


def test_merge_skips_comparing_known_common_prefix(monkeypatch):
    start_offsets = []
    original_compare = suffix_runs.compare_from

    def compare_spy(left: bytes, right: bytes, offset: int) -> tuple[bool, int]:
        start_offsets.append(offset)
        return original_compare(left, right, offset)

    monkeypatch.setattr(suffix_runs, "compare_from", compare_spy)
    _merge_sorted_runs(
        [
            sorted(b"p" * 50 + make_text(10 * run + i, 2).encode() for i in range(10))
            for run in range(8)
        ]
    )
    assert start_offsets[:7] == [0] * 7 and min(start_offsets[7:]) >= 50


def _assert_matches_reference(spark, texts: list[str], window: int, **options) -> None:
    rows = (
        remove_duplicate_substrings(
            create_documents_df(spark, documents(*texts)), window, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    actual = [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]
    assert actual == remove_duplicate_spans([text.encode() for text in texts], window)


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(1, 50_000), (12, 50_000), (12, 20)]
)
def test_dense_duplicates_match_reference_with_and_without_skewed_anchors(
    spark, window, bucket_suffixes
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab\0é", [9, 9, 1, 1], k=rng.randrange(90)))
        for _ in range(120)
    ]
    _assert_matches_reference(spark, texts, window, bucket_suffixes=bucket_suffixes)


def test_handles_length_threshold_document_boundaries_and_frequent_duplicates(spark):
    passage, line = make_text(1, 60), make_text(2, 14)
    texts = [
        f"<{passage.encode()[:length].decode(errors='ignore')}"
        for length in (400, 98, 99, 100)
    ]
    texts += [passage[:60], passage[60:], passage * 3, "ab" * 300]
    texts += [make_text(3, 50)] * 70 + [
        f"{make_text(i, 12)} {line} {make_text(-i * 7, 12)}" for i in range(10, 90)
    ]
    _assert_matches_reference(spark, texts, 100, bucket_suffixes=30)


def test_texts_are_shuffled_once(spark, small):
    result = remove_duplicate_substrings(read_table(spark, small, "documents"))
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_report_matches_brute_force_window_scan(spark, any_source):
    rank = F.coalesce("doc_id", F.lit(2**63 - 1))
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, any_source, "documents").select(
        rank, F.xxhash64(rank, content), "doc_id", content
    )
    rows = [
        (doc_id, bytes(text))
        for _, _, doc_id, text in sorted(docs.collect(), key=lambda row: row[:2])
    ]
    distinct_rows = list(dict.fromkeys(rows))
    results = dict(
        zip(
            distinct_rows,
            remove_duplicate_spans([text for _, text in distinct_rows], 100),
        )
    )
    expected = []
    for doc_id, text in rows:
        spans, deduplicated_text = results[doc_id, text]
        sizes = {
            "n_bytes": len(text),
            "n_removed": len(text) - len(deduplicated_text),
            "n_spans": len(spans),
        }
        expected.append(
            {"doc_id": doc_id, **sizes, "kept_sha256": sha256(deduplicated_text)}
        )
    assert_same_rows(repeated_passages(spark, any_source), expected)
