import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreflow.llm.labelled import sample_labelled_texts
from scoreflow.llm.logistic import fit_platt_scaling, sigmoid
from scoreflow.llm.quality import (
    QualityModel,
    QualityThresholds,
    fit_quality_model,
    with_quality,
)
from scoreflow.llm.queries import quality_verdicts
from scoreflow.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.brute_force import quality_metrics
from tests.llm.made_up import read_table_rows

RANDOM_MODEL = QualityModel(
    np.append(np.random.default_rng(0).normal(size=1 << 18), 0),
    0.1,
    QualityThresholds(),
)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab é#\n\t\u00a0", max_size=40), min_size=1, max_size=5))
def test_quality_scoring_is_independent_of_batching(texts):
    batch_result = RANDOM_MODEL.judge(pa.array(texts))
    for i, text in enumerate(texts):
        assert {
            name: batch_result[name][i] for name in quality_metrics(text)
        } == quality_metrics(text)
        assert batch_result["quality"][i] == pytest.approx(
            RANDOM_MODEL.judge(pa.array([text]))["quality"][0]
        )


def test_report_matches_reference_metrics(spark, any_source):
    rows = rows_of(quality_verdicts(spark, any_source))
    for row in rows:
        assert row.pop("kept") == (row.pop("quality") >= 0.5 and not row["base_failed"])
    assert_same_rows(
        rows,
        [
            {"doc_id": d["doc_id"], **quality_metrics(d["text"])}
            for d in read_table_rows(any_source)
        ],
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, medium):
    docs = read_table(spark, medium, "documents")
    labels = read_table(spark, medium, "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = labels.where("doc_id % 3 = 0").selectExpr(
        "doc_id", "quality AS label"
    )
    predictions = (
        with_quality(docs, model)
        .where("NOT base_failed")
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert predictions.kept[predictions.label == 1].mean() >= 0.99
    assert predictions.kept[predictions.label == 0].mean() <= 0.15
    assert ((predictions.quality - predictions.label) ** 2).mean() < 0.015


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.25 * margins - 1)).astype(int)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.25, -1), abs=0.05)
    assert fit_platt_scaling(-margins, labels)[0] == 0


def test_sample_respects_size_limits_and_is_independent_of_partitioning(spark, small):
    docs = read_table(spark, small, "documents")
    labels = read_table(spark, small, "labels")
    first, second = (
        rows_of(sample_labelled_texts(df, labels, "quality", 30, 40_000))
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(first, second)
    assert (
        0 < len(first) <= 30
        and sum(len(row["text"].encode()) for row in first) <= 40_000
    )
