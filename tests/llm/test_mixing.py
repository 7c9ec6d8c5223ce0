from collections import Counter

import pytest

from scoreflow.llm.mixing import MixSettings, plan_mix
from scoreflow.llm.queries import source_mix
from tests.compare import assert_same_rows, rows_of
from tests.llm.brute_force import mix_targets
from tests.llm.made_up import (
    split_on_whitespace,
    documents,
    create_documents_df,
    make_text,
    read_table_rows,
    with_clashing_columns,
)

COUNTS = {"a": 600, "b": 300, "c": 40, "d": 250, None: 200}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    return [
        doc
        for i, (source, count) in enumerate(COUNTS.items())
        for doc in documents(
            *(make_text(n, 5 + n % 16) for n in range(count)),
            first_id=1000 * i,
            source=source
        )
    ] + documents("", None, first_id=9000, source="wordless")


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(create_documents_df(spark, rows))


def _sizes(docs: list[dict]) -> Counter:
    word_counts = Counter()
    for doc in docs:
        word_counts[doc["source"]] += len(split_on_whitespace(doc["text"]))
    return word_counts


def test_report_matches_reference_mix_targets(spark, any_source):
    docs = read_table_rows(any_source)
    actual = rows_of(source_mix(spark, any_source))
    word_counts = _sizes(docs)
    assert sum(row["taken"] for row in actual) <= 1.5 * word_counts.total()
    assert all(
        0 <= row["uses"] <= 2 and row.pop("taken") == row.pop("uses") * row["size"]
        for row in actual
    )
    source_stats = {
        name: {"source_size": word_counts[name], "target": target}
        for name, target in mix_targets(word_counts).items()
    }
    expected = [
        {
            "doc_id": d["doc_id"],
            "size": len(split_on_whitespace(d["text"])),
            **source_stats[d["source"]],
        }
        for d in docs
    ]
    assert_same_rows(actual, expected)


def test_mix_is_deterministic_and_within_one_document_of_source_targets(
    spark, rows, mix
):
    docs = create_documents_df(spark, rows[::-1], 5)
    counts_df = mix.with_counts(docs)
    assert_same_rows(counts_df, plan_mix(docs).with_counts(docs))
    for _, source_rows in counts_df.toPandas().groupby("source", dropna=False):
        assert abs(source_rows.taken.sum() - source_rows.target.iloc[0]) <= 20
        assert source_rows.uses.max() - source_rows.uses.min() <= 1


def test_every_schedule_prefix_tracks_target_proportions(mix):
    targets = {row.source_no: row.target for row in mix.sources.collect()}
    sampled_words = Counter()
    for entry in mix.schedule.orderBy("mixed_words").collect():
        sampled_words[entry.source_no] += entry.words
        assert sampled_words.total() == entry.mixed_words
        assert all(
            abs(sampled_words[source_no] - entry.finish_time * target) <= 20 + 1e-6
            for source_no, target in targets.items()
        )


def test_apply_repeats_rows_and_preserves_all_columns(spark, rows, mix):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    repeat_counts = dict(mix.with_counts(docs).select("doc_id", "uses").collect())
    assert_same_rows(
        mix.apply(docs),
        [row for row in rows_of(docs) for _ in range(repeat_counts[row["doc_id"]])],
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_documents_df(
        spark, documents("a b c", "d") + documents("e f", first_id=5, source="books")
    )
    counts_df = plan_mix(docs, MixSettings(budget=9, max_epochs=3)).with_counts(docs)
    assert {
        (row.uses, row.target / row.source_size) for row in counts_df.collect()
    } == {(3, 3.0)}


def test_mix_settings_reject_zero_weight():
    with pytest.raises(ValueError):
        MixSettings(weights=(1, 0))
