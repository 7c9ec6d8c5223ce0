"""Tests for batch and streaming ingestion of delivered CSV files."""

import pytest

from scoreflow.plans.deliveries import follow_deliveries, load_deliveries
from scoreflow.session import session_setting
from scoreflow.sources.delimited import read_delimited
from scoreflow.sources.tables import read_table
from scoreflow.wine import CSV_HEADER, FEATURES, IS_RED
from tests.brute_force import parse_labelled_lines, parse_deliveries
from tests.compare import assert_same_rows, rows_of
from tests.made_up import write_deliveries

HEADER_LINE = ";".join(f'"{name}"' for name in CSV_HEADER)
DATA_LINE = "7;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;7"

# Synthetic CSV files with deliberately irregular formatting.
EDGE_CASE_FILES = [
    "",
    "\ufeff",
    HEADER_LINE,
    f"\ufeff{HEADER_LINE}\r\n{DATA_LINE}\r\n\r\n   \r\n{DATA_LINE}",
    f"\ufeff\n  \n{HEADER_LINE}\n{DATA_LINE}\n{HEADER_LINE}\n# export resumed\n;;;;;;;;;;;\n ; \n",
    f'any header\n{DATA_LINE};tank 4;\n7;0.27\n"7";"";" 0.3 ";"retest; qué 🍷";\\N;null;a\\;"b\\";3;4;5;"6"\n',
    f"{HEADER_LINE}\n{DATA_LINE[:-1]}6.0\n{DATA_LINE[:-1]} 07 \n{'9' * 9_000}x;{DATA_LINE[2:]}\n",
    f"{HEADER_LINE}\n\t\n{DATA_LINE}\n \t \r\n",
    f"\t\n{DATA_LINE}\n{DATA_LINE}",
    f"{HEADER_LINE}\n7\r8;{DATA_LINE}\n\r\r\n",
    f'{HEADER_LINE}\n{DATA_LINE}{";9" * 30_000}\n"6"{DATA_LINE[1:]}{";" * 30_000}\n',
]


@pytest.fixture
def deliveries(spark, small) -> list[dict]:
    edge_cases = [
        {"file_id": 1_000 * colour_index + i, "colour": colour, "file_text": text}
        for colour_index, colour in enumerate(IS_RED, 1)
        for i, text in enumerate(EDGE_CASE_FILES)
    ]
    return rows_of(read_table(spark, small, "wine_csv_files")) + edge_cases


def test_batch_load_keeps_all_rows_as_strings_and_is_idempotent(
    spark, workspace, tmp_path, deliveries
):
    expected = []
    for file, row in parse_deliveries(deliveries):
        expected.append({"table_name": file["colour"], **row, "is_red": None})
        if file["colour"] == "white":
            expected.append(
                {"table_name": "inference_test", **row, "quality": None, "is_red": 0.0}
            )
    input_dirs = write_deliveries(tmp_path, deliveries)
    for _ in range(2):
        assert_same_rows(
            load_deliveries(spark, *input_dirs, workspace.namespace), expected
        )
    assert workspace.table("inference_test").read().columns == list(FEATURES)


def test_restarted_stream_reads_only_new_files(spark, workspace, tmp_path, deliveries):
    delivered_files = []
    for new_files in ([], deliveries[::2], deliveries[1::2], []):
        delivered_files += new_files
        valid_df = follow_deliveries(
            spark, *write_deliveries(tmp_path, new_files), workspace.namespace
        )
        assert_same_rows(valid_df, parse_labelled_lines(delivered_files))
    quarantine_df = workspace.table("delivered_samples").quarantine.read()
    assert (
        quarantine_df.where("file_id IS NOT NULL").count()
        == len(parse_deliveries(delivered_files)) - valid_df.count()
    )


def test_split_file_is_scanned_once_and_skips_only_the_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n".join([" ", "a;b", *(f'{i};"say ""x;y"""' for i in range(500))])
    )
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        df = read_delimited(spark.read, str(tmp_path), ["a", "b"], ";")
        assert sorted((int(row.a), row.b) for row in df.collect()) == [
            (i, 'say "x;y"') for i in range(500)
        ]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
