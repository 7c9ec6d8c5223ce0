import pytest

from scoreflow.llm.__main__ import main
from scoreflow.llm.queries import REPORTS
from tests.llm.made_up import read_table_rows


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_report_to_output_path(spark, awkward, tmp_path):
    main(["personal_data", "--source", awkward, "--output", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(
        read_table_rows(awkward)
    )
