"""Job output storage: a catalog namespace and a directory under its location."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreflow.session import (
    reliable_checkpoint,
    create_local_df,
    ensure_checkpoint_dir,
)
from scoreflow.sources.tables import (
    Table,
    ensure_namespace,
    namespace_location,
    source_table,
)
from scoreflow.sources.topics import FolderTopic


@dataclass(frozen=True)
class Workspace:
    """A namespace for tables, and a directory for stream checkpoints, models and file-backed topics."""

    spark: SparkSession
    namespace: str
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, namespace: str | None = None) -> Workspace:
        """Open ``namespace``, creating it if needed.

        If omitted, a new namespace is created under the cluster's shared checkpoint directory. It is
        not cleaned up, because the DataFrame that a job returns reads from it.
        """
        location = None
        if namespace is None:
            namespace = f"scoreflow_{uuid.uuid4().hex}"
            location = f"{ensure_checkpoint_dir(spark)}/{namespace}"
        ensure_namespace(spark, namespace, location)
        # The hyphen prevents the directory name from colliding with a table name.
        return cls(
            spark, namespace, f"{namespace_location(spark, namespace)}/job-files"
        )

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name`` in this namespace. The table need not exist yet."""
        return Table(self.spark, f"{self.namespace}.{name}")

    def carry_over(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        source: str | None,
        source_table_name: str | None = None,
        transform_new_rows: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda new_rows, existing_rows: new_rows,
    ) -> Table:
        """Return the table ``name`` as a working copy that a job can modify without affecting the source.

        Each call inserts the source rows that have no match on ``key_columns``, conformed to
        ``schema``; existing rows are left unchanged. ``transform_new_rows`` can adjust the new rows
        based on the existing ones before they are appended.
        """
        table = self.table(name)
        source_rows = create_local_df(self.spark, [], schema)
        input_table = source and source_table(
            self.spark, source, source_table_name or name
        )
        if input_table and input_table.exists():
            source_rows = input_table.read().to(source_rows.schema)
        if not table.exists():
            table.create(source_rows)
        elif not (
            new_rows := source_rows.join(table.read(), list(key_columns), "left_anti")
        ).isEmpty():
            table.append(
                reliable_checkpoint(transform_new_rows(new_rows, table.read()))
            )
        return table

    def topic(self, name: str) -> FolderTopic:
        """Return the topic ``name``, stored in the workspace directory."""
        return FolderTopic(self.spark, f"{self.folder}/topics/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.folder}/checkpoints/{stream_name}"
