"""Model registry backed by a table that stores the trees for each model name and version.

Versions are stored as strings but sorted numerically. Names must match exactly. Only one job may
register models at a time, since Parquet tables don't support transactions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scoreflow.models.tracking import MODEL_PATH
from scoreflow.models.trees import MODEL_SCHEMA, BoostedTrees
from scoreflow.session import reliable_checkpoint, create_local_df
from scoreflow.sources.tables import ReadableTable, Table, source_table
from scoreflow.workspace import Workspace

ENTRY_SCHEMA = (
    "model_path string, model_name string, model_version string, run_id string"
)
REGISTRY_SCHEMA = f"{ENTRY_SCHEMA}, {MODEL_SCHEMA}"

# Limits on the models sent to the executors in one pass. A single model may exceed the node limit.
MAX_NODES_PER_PASS = 500_000
MAX_MODELS_PER_PASS = 32


class UnknownModel(LookupError):
    """Raised when a model or version is not found in the registry."""


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model with its registered name and version."""

    name: str
    version: str
    model: BoostedTrees

    @property
    def number(self) -> int:
        return int(self.version)

    @classmethod
    def from_row(cls, row: Row) -> ModelVersion:
        return cls(row.model_name, row.model_version, BoostedTrees.from_row(row))


def version_number() -> Column:
    return F.col("model_version").cast("int")


def _resolve_version_conflicts(new: DataFrame, known: DataFrame) -> DataFrame:
    """Renumber versions in ``new`` that conflict with ``known``, starting after the model's highest version."""
    existing_df = known.select(
        "model_name", "model_version", F.lit(True).alias("is_taken")
    )
    max_version_df = (
        known.unionByName(new)
        .groupBy("model_name")
        .agg(F.max(version_number()).alias("highest"))
    )
    offset = F.row_number().over(
        Window.partitionBy("model_name", "is_taken").orderBy(version_number())
    )
    version = F.when(
        F.col("is_taken"), (F.col("highest") + offset).cast("string")
    ).otherwise(F.col("model_version"))
    joined_df = new.join(existing_df, ["model_name", "model_version"], "left").join(
        max_version_df, "model_name"
    )
    return joined_df.withColumn("model_version", version).select(known.columns)


@dataclass(frozen=True)
class Registry:
    """A model registry stored in a ``REGISTRY_SCHEMA`` table. Registering requires a catalog table."""

    table: ReadableTable

    @classmethod
    def of(
        cls, spark: SparkSession, source: str, target: str | None = None
    ) -> Registry:
        """Open the registry that jobs read: the target's ``model_versions`` if it exists, else the source's."""
        if target is not None and Table(spark, f"{target}.model_versions").exists():
            return cls.in_workspace(Workspace.open(spark, target), source)
        return cls(source_table(spark, source, "model_versions"))

    @classmethod
    def in_workspace(
        cls,
        workspace: Workspace,
        source: str | None = None,
        name: str = "model_versions",
        schema: str = REGISTRY_SCHEMA,
    ) -> Registry:
        """Open the workspace's registry and sync any new versions from the source.

        A source version whose number is already used in the workspace gets the next available number.
        """
        key_columns = ["model_name", "model_path"]
        return cls(
            workspace.carry_over(
                name,
                schema,
                key_columns,
                source,
                "model_versions",
                _resolve_version_conflicts,
            )
        )

    def versions(self, name: str) -> DataFrame:
        return self.table.read().where(F.col("model_name") == name)

    def latest_number(self, name: str) -> int | None:
        """Return the model's highest version number, or ``None`` if it has no versions."""
        return self.versions(name).agg(F.max(version_number())).first()[0]

    def newest(self, name: str, limit: int) -> list[ModelVersion]:
        """Load up to ``limit`` versions, highest first. Raise :class:`UnknownModel` if there are none."""
        rows = self.versions(name).orderBy(version_number().desc()).take(limit)
        if not rows:
            raise UnknownModel(f"the model {name!r} has no registered version")
        return [ModelVersion.from_row(row) for row in rows]

    def latest(self, name: str) -> ModelVersion:
        """Load the highest version. Raise :class:`UnknownModel` if there is none."""
        return self.newest(name, 1)[0]

    def load(self, name: str, version: str) -> ModelVersion:
        """Load the given version. Raise :class:`UnknownModel` if it isn't registered."""
        row = self.versions(name).where(F.col("model_version") == version).first()
        if row is None:
            raise UnknownModel(f"the model {name!r} has no version {version!r}")
        return ModelVersion.from_row(row)

    def register(self, name: str, run_id: str, model: BoostedTrees) -> ModelVersion:
        """Register a run's model as the next version of ``name``. Gaps in the numbering aren't filled."""
        version = str((self.latest_number(name) or 0) + 1)
        entry = {
            "model_path": MODEL_PATH % run_id,
            "model_name": name,
            "model_version": version,
            "run_id": run_id,
            **model.as_row(),
        }
        self.table.append(create_local_df(self.table.spark, [entry], REGISTRY_SCHEMA))
        return ModelVersion(name, version, model)


def _batch_versions(
    versions_df: DataFrame, max_nodes: int
) -> Iterator[list[ModelVersion]]:
    batch, node_count = [], 0
    for version in map(ModelVersion.from_row, versions_df.toLocalIterator()):
        node_count += version.model.node_count
        if batch and (node_count > max_nodes or len(batch) == MAX_MODELS_PER_PASS):
            yield batch
            batch, node_count = [], version.model.node_count
        batch.append(version)
    yield batch


def evaluate_versions(
    versions_df: DataFrame,
    evaluate: Callable[[Sequence[BoostedTrees]], DataFrame],
    max_nodes: int = MAX_NODES_PER_PASS,
) -> DataFrame:
    """Evaluate every registry row in ``versions_df``, batching models to share passes over the data.

    ``evaluate`` must return at most one row per ``model_no``, the model's index in its input list.
    The result has one row per version, with ``model_name``, ``model_version`` and the metric
    columns, which are null if ``evaluate`` returned no row for that model.
    """
    results_df = None
    for batch in _batch_versions(versions_df, max_nodes):
        lookup_df = create_local_df(
            versions_df.sparkSession,
            [
                {
                    "model_no": model_no,
                    "model_name": entry.name,
                    "model_version": entry.version,
                }
                for model_no, entry in enumerate(batch)
            ],
            "model_no int, model_name string, model_version string",
        )
        # If there are no versions, evaluate an empty placeholder model to get the result schema.
        metrics_df = evaluate([entry.model for entry in batch] or [BoostedTrees(0.0)])
        batch_df = lookup_df.join(metrics_df, "model_no", "left").drop("model_no")
        results_df = (
            batch_df
            if results_df is None
            else reliable_checkpoint(results_df).unionByName(batch_df)
        )
    return results_df
