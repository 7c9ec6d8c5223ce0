"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work wherever Spark's streaming checkpoints do: on
HDFS and on any storage with atomic folder renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _list_visible_entries(spark: SparkSession, folder: str):
    """List the folder entries visible to Spark's readers, without copying them out of the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[^_.]*")
    )


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count a folder's non-hidden files and subfolders; return 0 if it doesn't exist."""
    return len(_list_visible_entries(spark, folder))


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries counted by :func:`count_entries`."""
    if not len(entries := _list_visible_entries(spark, folder)):
        return []
    # One Py4J call per entry would cost far more than the listing, so fetch all paths as a single string.
    # Hadoop normalizes paths, so none of them can contain the "/./" separator.
    apache = spark._jvm.org.apache
    paths = apache.commons.collections4.IteratorUtils.arrayIterator(
        apache.hadoop.fs.FileUtil.stat2Paths(entries)
    )
    return [
        path.rpartition("/")[2]
        for path in apache.commons.lang3.StringUtils.join(paths, "/./").split("/./")
    ]


@contextmanager
def _staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path and delete anything left there on exit."""
    staging_path = f"{parent}/_staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
    finally:
        fs.delete(hadoop_path, True)


def _commit_staged_folders(
    spark: SparkSession, parent: str, staged: Mapping[str, str]
) -> None:
    """Move staged folders into ``parent``; ``staged`` maps each target name to its staging path."""
    (fs, _), path_cls = (
        _resolve_hadoop_path(spark, parent),
        spark._jvm.org.apache.hadoop.fs.Path,
    )
    for name, staging_path in staged.items():
        if not fs.rename(path_cls(staging_path), path_cls(f"{parent}/{name}")):
            raise OSError(f"cannot rename {staging_path} to {parent}/{name}")


def add_folder_once(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> bool:
    """Atomically create ``folder`` from the output of ``write``; return False if it already exists.

    ``write`` populates a hidden staging folder, which is then renamed. Batch and streaming readers
    never see partial output, and a retry never rewrites files they may have read. A failed
    attempt cleans up its own staging folder.
    """
    if exists(spark, folder):
        return False
    parent, _, name = folder.rpartition("/")
    with _staging_folder(spark, parent) as staging_path:
        write(staging_path)
        if exists(spark, folder):
            return False
        _commit_staged_folders(spark, parent, {name: staging_path})
        return True


def add_subfolders_once(
    spark: SparkSession, parent: str, write: Callable[[str], None]
) -> list[str]:
    """Like :func:`add_folder_once`, for each subfolder created by one ``write``; return the names added."""
    with _staging_folder(spark, parent) as staging_path:
        write(staging_path)
        new_names = sorted(
            set(entry_names(spark, staging_path)).difference(entry_names(spark, parent))
        )
        _commit_staged_folders(
            spark, parent, {name: f"{staging_path}/{name}" for name in new_names}
        )
        return new_names
