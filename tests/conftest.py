"""Shared fixtures: the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from scoreflow.session import build_session
from scoreflow.workspace import Workspace
from tests import made_up

# On tables this small, the JVM's optimizing JIT compiler and concurrent GC cost more than they save.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "scoreflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "4",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_folder) -> str:
    """A source with about 600 labelled samples and 1,000 topic records."""
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_folder) -> str:
    """A source ten times the size of ``small``."""
    return str(data_folder / "sf0.01")


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.open(spark)


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """A synthetic source with nulls, duplicates, ties, skewed groups and unparseable values."""
    return made_up.write_source(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A source that has models and an endpoint, but no data yet."""
    endpoint = {
        "endpoint_name": "wine_model_endpoint",
        "model_name": "wine_model",
        "model_version": "9",
    }
    return made_up.write_source(
        tmp_path_factory.mktemp("empty"), serving_endpoints=[endpoint]
    )
