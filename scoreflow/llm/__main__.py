"""``python -m scoreflow.llm REPORT --source SOURCE --output FOLDER`` writes one report as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from scoreflow.llm.queries import REPORTS
from scoreflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m scoreflow.llm", description="Report on a table of documents."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="a catalog namespace, or a folder of <table>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    spark = build_session(f"scoreflow {options.report.__name__}")
    options.report(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
