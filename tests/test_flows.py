"""End-to-end pipeline tests, run through the entry points and the CLI."""

import time
from statistics import mean

import pytest

from scoreflow import cli
from scoreflow.sources.tables import read_table
from scoreflow.wine import PREDICTION_COLUMN
from tests import brute_force
from tests.compare import rows_of


def expected_predictions(spark, source: str, model) -> list[dict]:
    samples = rows_of(read_table(spark, source, "inference_samples").drop("sample_id"))
    return [
        {
            **sample,
            PREDICTION_COLUMN: (
                "yes" if brute_force.margin(model, feature_values) > 0 else "no"
            ),
        }
        for sample in samples
        if None not in (feature_values := brute_force.features(sample))
    ]


def test_cli_passes_options_to_job_and_saves_result(spark, odd, workspace, capsys):
    table = workspace.table("nodes")
    options = f"--source {odd} --n-estimators 2 --max-depth 1 --save-as {table.name}"
    cli.main(["export_fitted_trees", *options.split()])
    assert table.read().count() == 6 and "leaf_value" in capsys.readouterr().out


def test_cli_uses_job_specific_defaults():
    parse = cli.build_parser().parse_args
    assert parse("boost_until_no_gain --source lab".split()).n_estimators == 1_000
    assert parse("train_boosted_trees --source lab".split()).n_estimators == 100
    assert parse("top_runs --source lab --conf a=b=c".split()).conf == [("a", "b=c")]


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: scoreflow {job}" in capsys.readouterr().out
