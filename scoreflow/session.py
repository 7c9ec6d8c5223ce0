"""Spark session setup and helpers for caching and checkpointing intermediate results."""

from __future__ import annotations

import gc
import tempfile
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Over TCP, short Python tasks often wait 40 ms for a delayed ACK, and training runs many of them.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    app_name: str = "scoreflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, extended or overridden by ``settings``.

    Master, memory and catalog come from the cluster's own configuration. The jobs give the same
    results in any other session.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster, ``spark.checkpoint.dir`` must be set to a directory that all executors can access.
    Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scoreflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Call :func:`reliable_checkpoint`, then block until Spark has removed the upstream shuffle files."""
    checkpointed_df = reliable_checkpoint(rows)
    # ``rows.rdd`` would replan the query, yielding different shuffle dependencies from those that ran.
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of shuffles and checkpoints that are no longer referenced by any DataFrame.

    Spark's ContextCleaner only detects them after garbage collection, which may not otherwise run for a long time.
    """
    gc.collect()
    # Py4J notifies the JVM of released references from a thread that polls once a second.
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", None
    )
    deadline = time.monotonic() + 3
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.02)
    spark.sparkContext._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from dictionaries, such as runs or a model, using Arrow to avoid Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
