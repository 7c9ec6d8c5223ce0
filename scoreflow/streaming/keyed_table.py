"""A table with one row per key, maintained by streaming upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreflow.sources.tables import Table
from scoreflow.streaming.batches import BatchTable

_FIRST_BATCH = "first_batch_id"


class KeyedTable:
    """A merge-on-read Parquet table that supports upserts without a full rewrite per micro-batch.

    Each batch appends to the changelog table ``<name>_changes``, and ``<name>`` is a view of the
    latest change per key. Once there are as many changes as rows in the last snapshot, the next
    batch compacts all keys into a new snapshot, and the view reads from that batch onward. The view
    therefore scans at most about twice as many rows as there are keys, and write amplification is a
    small constant factor. A snapshot drops the earlier partitions written by the same run;
    partitions from previous runs are retained but no longer read.

    Changes are ordered by the ``version`` columns, then by batch id. If the latest change matches
    the SQL condition ``deleted``, it acts as a tombstone: the key is hidden from the view, and an
    older change cannot restore it.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        checkpoint: str,
        key: str | Sequence[str],
        version: Sequence[str] = (),
        deleted: str = "false",
    ) -> None:
        self.table = table
        self._changes = BatchTable.open(table.sibling("changes"), schema, checkpoint)
        key = [key] if isinstance(key, str) else key
        self._key = ", ".join(key)
        self._version = version
        self._deleted = deleted
        self._values = [name for name in schema.names if name not in key]
        if table.exists():
            properties = dict(
                table.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()
            )
            self._first_batch = int(properties.get(_FIRST_BATCH, 0))
        else:
            self._show_from(0)

    def upsert(self, changes: DataFrame, batch_id: int) -> bool:
        """Upsert a micro-batch, which may contain duplicate keys. Return False if it was already applied."""
        spark = changes.sparkSession
        changes = changes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        previous_changes = self._shown_changes(spark).where(
            F.col("batch_id") < batch_id
        )
        is_snapshot = batch_id > self._first_batch + 1 and self._has_doubled(
            previous_changes
        )
        if is_snapshot:
            changes = changes.unionByName(previous_changes)
        if not self._changes.append(
            spark.sql(self._newest("{changes}"), changes=changes), batch_id
        ):
            return False
        if is_snapshot:
            self._show_from(batch_id)
            self._changes.drop_own(self._changes.written - {batch_id})
        return True

    def rows_of(self, groups: DataFrame) -> DataFrame:
        """Return the current rows that match ``groups`` on all of its columns.

        Those columns must be immutable for each key. Unlike a join with the view, this aggregates
        only the changes for the requested groups.
        """
        spark = groups.sparkSession
        changes = self._shown_changes(spark).join(groups, groups.columns, "left_semi")
        return spark.sql(self._newest("{changes}"), changes=changes).where(
            f"NOT ({self._deleted})"
        )

    def _shown_changes(self, spark: SparkSession) -> DataFrame:
        return spark.table(self._changes.table.name).where(
            F.col("batch_id") >= self._first_batch
        )

    def _has_doubled(self, previous_changes: DataFrame) -> bool:
        total_count, snapshot_count = previous_changes.agg(
            F.count("*"), F.count_if(F.col("batch_id") == self._first_batch)
        ).first()
        return total_count >= 2 * snapshot_count

    def _newest(self, from_clause: str) -> str:
        """Build SQL for the latest change per key. Partial aggregation reduces hot keys before the shuffle."""
        value_columns = ", ".join(self._values)
        order_columns = ", ".join([*self._version, "batch_id"])
        return (
            f"SELECT {self._key}, newest.* FROM ("
            f"SELECT {self._key}, max_by(struct({value_columns}), struct({order_columns})) AS newest"
            f" FROM {from_clause} GROUP BY {self._key})"
        )

    def _show_from(self, batch_id: int) -> None:
        latest_sql = self._newest(
            f"{self._changes.table.name} WHERE batch_id >= {batch_id}"
        )
        self.table.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table.name} TBLPROPERTIES ({_FIRST_BATCH} = {batch_id})"
            f" AS SELECT * FROM ({latest_sql}) WHERE NOT ({self._deleted})"
        )
        self._first_batch = batch_id
