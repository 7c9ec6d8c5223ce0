"""Experiment tracking: log training runs to a table and persist each run's model."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scoreflow.models.signature import WINE_SIGNATURE, Signature
from scoreflow.models.trees import MODEL_SCHEMA, BoostedTrees
from scoreflow.operators.runs import with_run_results
from scoreflow.session import create_local_df
from scoreflow.sources import files
from scoreflow.sources.tables import SchemaMismatch
from scoreflow.workspace import Workspace

RUN_SCHEMA = (
    "run_id string, experiment_id bigint, parent_run_id string, run_name string,"
    " params map<string, string>, metrics map<string, double>, start_time timestamp"
)
_SAVED_MODEL_SCHEMA = f"signature string, {MODEL_SCHEMA}"

# Path template for a run's model, relative to the workspace folder.
MODEL_PATH = "runs/%s/model"


@dataclass(frozen=True)
class Run:
    """A training run; its ID and start time are assigned on creation."""

    run_name: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float] = field(default_factory=dict)
    parent_run_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Tracker:
    """Tracks one experiment's runs in the workspace's ``experiment_runs`` table."""

    workspace: Workspace
    experiment_id: int = 0

    def record(self, *runs: Run) -> None:
        """Append runs to the table, converting their parameter values to strings."""
        rows = [
            {
                **asdict(run),
                "experiment_id": self.experiment_id,
                "params": {name: str(value) for name, value in run.params.items()},
            }
            for run in runs
        ]
        table = self.workspace.table("experiment_runs")
        table.append(create_local_df(table.spark, rows, RUN_SCHEMA))

    def recorded(self, runs: Iterable[Run]) -> DataFrame:
        """Return the stored rows for the given runs."""
        run_ids = [run.run_id for run in runs]
        return (
            self.workspace.table("experiment_runs")
            .read()
            .where(F.col("run_id").isin(run_ids))
        )

    def best_saved_run(self) -> Row | None:
        """Return the ``run_id`` and ``test_auc`` of the experiment's best run with a model in this workspace.

        Runs are ranked by highest test AUC (nulls last), then by latest start time.
        """
        table = self.workspace.table("experiment_runs")
        if not table.exists():
            return None
        runs_df = with_run_results(
            table.read().where(F.col("experiment_id") == self.experiment_id)
        )
        ranked_df = runs_df.orderBy(
            F.desc_nulls_last("test_auc"), F.desc("start_time"), "run_id"
        )
        candidates = ranked_df.select("run_id", "test_auc").toLocalIterator()
        return next((run for run in candidates if self.has_model(run.run_id)), None)

    def has_model(self, run_id: str) -> bool:
        return files.exists(self.workspace.spark, self._model_folder(run_id))

    def _model_folder(self, run_id: str) -> str:
        return f"{self.workspace.folder}/{MODEL_PATH % run_id}"

    def save_model(
        self, run_id: str, model: BoostedTrees, signature: Signature = WINE_SIGNATURE
    ) -> None:
        """Save a run's model with its signature; a saved model is never overwritten."""
        row = {"signature": signature.to_json(), **model.as_row()}
        model_df = create_local_df(self.workspace.spark, [row], _SAVED_MODEL_SCHEMA)
        model_df.write.parquet(self._model_folder(run_id))

    def saved_model(self, run_id: str) -> DataFrame:
        """Read a run's saved model as a single-row DataFrame."""
        reader = self.workspace.spark.read.schema(_SAVED_MODEL_SCHEMA)
        return reader.parquet(self._model_folder(run_id))

    def load_model(
        self, run_id: str, signature: Signature = WINE_SIGNATURE
    ) -> BoostedTrees:
        """Load a run's model from storage; raise ``SchemaMismatch`` if its saved signature differs."""
        (row,) = self.saved_model(run_id).toArrow().to_pylist()
        if Signature.from_json(row["signature"]) != signature:
            raise SchemaMismatch(f"the model of run {run_id} has another signature")
        return BoostedTrees.from_row(row)
