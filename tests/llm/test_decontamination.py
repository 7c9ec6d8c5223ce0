import random

import pytest

from scoreflow.llm.decontamination import OverlapRule, compute_benchmark_overlap
from scoreflow.llm.queries import benchmark_contamination
from scoreflow.llm.statements import BENCHMARK_CONTAMINATION_SQL
from scoreflow.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import documents, make_text, write_source


def _compute_overlap(spark, source, rule=OverlapRule()):
    return compute_benchmark_overlap(
        read_table(spark, source, "documents"),
        read_table(spark, source, "benchmark"),
        rule,
    )


def test_report_matches_reference_sql(spark, any_source):
    assert_same_rows(
        benchmark_contamination(spark, any_source),
        run_sql(BENCHMARK_CONTAMINATION_SQL, any_source),
    )


def test_contamination_requires_full_ordered_shingles_and_five_percent_overlap(
    spark, tmp_path
):
    item_words = [f"wé{i}" for i in range(15)]
    shingle = " ".join(item_words[:13])
    expected_by_text = {
        " ".join(item_words[:12]): (0, False),
        " ".join(item_words[::-1]): (0, False),
        shingle.upper(): (0, False),
        ",\n".join(item_words).replace("w", "W"): (15, True),
        f"{make_text(1, 247)} {shingle}": (13, True),
        f"{shingle} {make_text(1, 248)}": (13, False),
    }
    source = write_source(
        tmp_path,
        documents(*expected_by_text),
        benchmark=[{"item_id": 1, "text": " ".join(item_words)}],
    )
    rows = _compute_overlap(spark, source).orderBy("doc_id").collect()
    assert [(row.n_hit, row.contaminated) for row in rows] == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(shingle_words=1), OverlapRule(shingle_words=5, block_bytes=12_000)],
)
def test_overlap_is_independent_of_shingle_and_block_size(spark, tmp_path, rule):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(60))) for _ in range(60)
    ]
    items = [
        {"item_id": i, "text": " ".join(rng.choices("ab", [3, 1], k=i))}
        for i in range(2, 20)
    ]
    source = write_source(tmp_path, documents(*texts), benchmark=items)
    actual_df = _compute_overlap(spark, source, rule).selectExpr(
        "doc_id", "n_hit", "size(item_ids) AS n_items"
    )
    assert_same_rows(
        actual_df,
        run_sql(BENCHMARK_CONTAMINATION_SQL, source).select(actual_df.columns),
    )
