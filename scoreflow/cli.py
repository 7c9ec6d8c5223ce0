"""Command-line interface: ``scoreflow JOB --option value ...``, with one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from scoreflow.models.boosting import Settings
from scoreflow.models.endpoints import Workload
from scoreflow.models.search import SearchSpace
from scoreflow.models.stopping import EarlyStopping
from scoreflow.plans import (
    batch_scoring,
    deliveries,
    evaluation,
    experiments,
    flows,
    live_scoring,
    live_tables,
    monitoring,
    preparation,
    relay,
    remote_scoring,
    serving,
    stages,
    topic_events,
    training,
    tuning,
)
from scoreflow.session import build_session
from scoreflow.sources.tables import Table
from scoreflow.sources.topics import KafkaConnection, ReadableTopic, Topic, open_topic

_MODULES = (
    stages,
    flows,
    deliveries,
    preparation,
    training,
    tuning,
    evaluation,
    experiments,
    serving,
    topic_events,
    live_scoring,
    relay,
    live_tables,
    batch_scoring,
    remote_scoring,
    monitoring,
)
JOBS: dict[str, Callable] = {
    job.__name__: job for module in _MODULES for job in module.JOBS
}

_TOPIC_TYPES = (Topic, ReadableTopic)
_OPTION_GROUPS = (Settings, SearchSpace, EarlyStopping, Workload)


def _iter_parameters(function: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield the name, type and default of each parameter except the SparkSession."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = hints[name]
        if NoneType in get_args(param_type):
            param_type = get_args(param_type)[0]
        if param_type is not SparkSession:
            yield name, param_type, parameter.default


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter that can be parsed from a string; callables are Python-only."""
    for name, param_type, default in _iter_parameters(function):
        flag = f"--{name.replace('_', '-')}"
        kwargs = {"required": True}
        if default is not inspect.Parameter.empty:
            kwargs = {
                "default": default,
                "help": None if default is None else "default: %(default)s",
            }
        if param_type in _OPTION_GROUPS:
            _add_options(parser, param_type)
            parser.set_defaults(**dataclasses.asdict(default))
        elif param_type in _TOPIC_TYPES:
            parser.add_argument(
                flag, **{**kwargs, "help": "a Kafka topic's name, or a folder's path"}
            )
        elif get_origin(param_type) in (Sequence, tuple):
            nargs = (
                len(get_args(param_type)) if get_origin(param_type) is tuple else "*"
            )
            parser.add_argument(
                flag, type=get_args(param_type)[0], nargs=nargs, **kwargs
            )
        elif param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif param_type in (str, int, float):
            parser.add_argument(flag, type=param_type, **kwargs)


def _add_kafka_options(parser: argparse.ArgumentParser) -> None:
    kafka_group = parser.add_argument_group(
        "Kafka", "Without --bootstrap-servers, topics are folders."
    )
    kafka_group.add_argument("--bootstrap-servers")
    kafka_group.add_argument(
        "--security-protocol", default=KafkaConnection.security_protocol
    )
    kafka_group.add_argument("--sasl-mechanism", default=KafkaConnection.sasl_mechanism)
    kafka_group.add_argument(
        "--jaas-file",
        type=Path,
        help="holds the login, which so stays off the command line",
    )


def _build_kafka_connection(options: argparse.Namespace) -> KafkaConnection | None:
    if options.bootstrap_servers is None:
        return None
    jaas_config = options.jaas_file and options.jaas_file.read_text().strip()
    return KafkaConnection(
        options.bootstrap_servers,
        options.security_protocol,
        options.sasl_mechanism,
        jaas_config,
    )


def _build_job_arguments(
    function: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict[str, object]:
    arguments = {}
    for name, param_type, _ in _iter_parameters(function):
        value = getattr(options, name, None)
        if param_type in _OPTION_GROUPS:
            arguments[name] = param_type(
                **_build_job_arguments(param_type, options, spark)
            )
        elif value is not None:
            arguments[name] = (
                open_topic(spark, value, _build_kafka_connection(options))
                if param_type in _TOPIC_TYPES
                else value
            )
    return arguments


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="scoreflow", description="Run one of the wine-scoring jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
        if any(
            param_type in _TOPIC_TYPES for _, param_type, _ in _iter_parameters(job)
        ):
            _add_kafka_options(subparser)
        if get_type_hints(job)["return"] is not NoneType:
            result_group = subparser.add_argument_group("result")
            result_group.add_argument(
                "--save-as", metavar="TABLE", help="also write it as this new table"
            )
            result_group.add_argument(
                "--show", metavar="ROWS", type=int, default=20, help="default: 20"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then optionally save and display its result."""
    options = build_parser().parse_args(argv)
    job = JOBS[options.job]
    spark = build_session(f"scoreflow {options.job}", dict(options.conf))
    result_df = job(spark, **_build_job_arguments(job, options, spark))
    if result_df is None:
        return
    if options.save_as:
        table = Table(spark, options.save_as)
        table.create(result_df)
        result_df = table.read()
    if options.show:
        result_df.show(options.show, truncate=60)
