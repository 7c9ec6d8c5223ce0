from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreflow.llm.statements import BENCHMARK_CONTAMINATION_SQL
from scoreflow.sources.tables import read_table
from tests.compare import rows_of, run_sql
from tests.llm.brute_force import hamming_classes, quality_metrics, simhash
from tests.llm.made_up import read_table_rows


def _ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def _count_simhash_classes(rows: list[dict], corpus_rows: list[dict]) -> Counter:
    classes = hamming_classes({simhash(row["text"]) for row in corpus_rows}, 4)
    return Counter(classes[simhash(row["text"])] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, any_source, tmp_path):
    stored = rows_of(corpus_pipeline.run(spark, any_source, str(tmp_path)))
    outputs = [
        rows_of(spark.read.parquet(str(tmp_path / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for input_rows, output_rows in zip(
        [read_table_rows(any_source), *outputs], outputs
    ):
        assert all(row in input_rows for row in output_rows) and bool(
            output_rows
        ) == bool(input_rows)

    filtered, deduplicated, decontaminated, mixed = outputs
    overlap = rows_of(run_sql(BENCHMARK_CONTAMINATION_SQL, any_source))
    contaminated_ids = {row["doc_id"] for row in overlap if row["contaminated"]}
    assert not any(quality_metrics(row["text"])["base_failed"] for row in filtered)
    assert _count_simhash_classes(deduplicated, filtered) == Counter(
        set(_count_simhash_classes(filtered, filtered))
    )
    assert _ids(decontaminated) == _ids(
        [row for row in deduplicated if row["doc_id"] not in contaminated_ids]
    )
    assert all(
        count <= 2 * _ids(decontaminated)[doc_id]
        for doc_id, count in _ids(mixed).items()
    )
    assert _ids(stored) == _ids(mixed)


@pytest.mark.parametrize(
    ("name", "kept"), [("near_duplicates", 10), ("decontamination", 10)]
)
def test_downstream_filters_handle_unfiltered_input(spark, awkward, name, kept):
    docs = read_table(spark, awkward, "documents")
    rows = rows_of(dict(corpus_pipeline.STAGES)[name](spark, docs, awkward))
    assert len(rows) == kept and all(row in read_table_rows(awkward) for row in rows)


def test_failed_run_resumes_after_last_completed_stage(
    spark, small, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name: str, fail_once: bool):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            should_fail = fail_once and calls.count(name) == 1
            return (
                docs.withColumn("text", F.raise_error("out of luck").cast("string"))
                if should_fail
                else docs
            )

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("one", False), make_stage("two", True), make_stage("three", False)],
    )
    with pytest.raises(Exception, match="out of luck"):
        corpus_pipeline.run(spark, small, str(tmp_path))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, small, str(tmp_path), resume=True)
    assert calls == ["one", "two", "two", "three"] and _ids(
        rows_of(resumed_df)
    ) == _ids(read_table_rows(small))


def test_resume_fails_when_upstream_output_is_missing(spark, small, tmp_path):
    (tmp_path / "mixing").mkdir()
    with pytest.raises(FileExistsError, match="stage before"):
        corpus_pipeline.run(spark, small, str(tmp_path), resume=True)
