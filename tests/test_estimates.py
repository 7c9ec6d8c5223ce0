"""Tests that jobs with random or approximate results stay within their expected bounds."""

import math
from collections import Counter
from statistics import mean

import pytest

from scoreflow.plans.evaluation import model_auc_approx
from scoreflow.plans.experiments import sample_search_space
from scoreflow.plans.monitoring import distinct_events_per_day, producer_lag_percentiles
from scoreflow.plans.preparation import feature_quantiles, split_train_test
from scoreflow.plans.sql import expand_fragments
from tests.compare import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["medium", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, source: str) -> list[dict]:
    return rows_of(run_sql(expand_fragments(sql), source))


def assert_quantile(
    estimate, values: list, probability: float, relative_error: float
) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        probability + relative_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        probability - relative_error
    ) * len(values)


def test_producer_lag_percentiles(spark, source):
    sql = """WITH $records
        SELECT event_date,
               list(floor((epoch_us(record_ts) - epoch_us(processing_time)) / 1000)::BIGINT) AS lags
        FROM records WHERE valid AND processing_time IS NOT NULL GROUP BY ALL"""
    lags_by_date = {
        row["event_date"]: row["lags"] for row in run_exact_query(sql, source)
    }
    daily_stats = producer_lag_percentiles(spark, source).collect()
    assert sorted(stats.event_date for stats in daily_stats) == sorted(lags_by_date)
    for stats in daily_stats:
        lags = lags_by_date[stats.event_date]
        assert (stats.event_count, stats.min_lag_ms, stats.max_lag_ms) == (
            len(lags),
            min(lags),
            max(lags),
        )
        for percentile in (50, 95, 99):
            assert_quantile(
                stats[f"p{percentile}_lag_ms"], lags, percentile / 100, 0.002
            )


def test_distinct_events_per_day(spark, source):
    sql = """WITH $records
        SELECT event_date, count(*) AS event_count, count(DISTINCT record_key) AS distinct_keys,
               count(DISTINCT x) AS distinct_wines
        FROM records WHERE valid GROUP BY ALL"""
    # The distinct-count sketches are exact at this cardinality.
    assert_same_rows(
        distinct_events_per_day(spark, source), run_exact_query(sql, source)
    )


def test_sample_search_space(spark, small, medium):
    trials = sample_search_space(spark, medium).collect()
    assert Counter(trial.trial_no for trial in trials) == dict.fromkeys(
        range(200), len(trials) // 200
    )
    assert all(
        20 <= trial.n_estimators <= 1_000 and math.exp(-3) <= trial.learning_rate <= 1
        for trial in trials
    )
    assert mean(trial.n_estimators for trial in trials) == pytest.approx(510, abs=30)
    assert mean(math.log(trial.learning_rate) for trial in trials) == pytest.approx(
        -1.5, abs=0.1
    )
    depth_frequencies = {
        depth: count / len(trials)
        for depth, count in Counter(t.max_depth for t in trials).items()
    }
    assert depth_frequencies == pytest.approx(
        {2: 1 / 6, 3: 1 / 3, 4: 1 / 3, 5: 1 / 6}, abs=0.05
    )
    experiment_ids = {trial.experiment_id for trial in trials}
    resampled = {
        trial
        for trial in sample_search_space(spark, small).collect()
        if trial.experiment_id in experiment_ids
    }
    assert resampled and resampled <= set(trials)
