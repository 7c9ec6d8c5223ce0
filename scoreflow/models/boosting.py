"""Distributed gradient boosting with log loss (Friedman, 2001), without subsampling.

A model is initialized to the log-odds of the labels. Each tree is a regression tree on the
residuals, and each leaf takes one Newton step, scaled by the learning rate. Training is
deterministic: the same rows produce the same model regardless of seed, row order or partitioning.

Spark ML's ``GBTClassifier`` fits a different model (no prior, no Newton step, thresholds from a
sample), doesn't support exact splits, and can't train several models in the same pass.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.models.blocks import BinnedRows, SortedRows
from scoreflow.models.splitting import (
    PartialTree,
    HistogramSplitFinder,
    NoOpSplitFinder,
    ExactSplitFinder,
    Split,
    SplitFinder,
    GradientStats,
)
from scoreflow.models.trees import BoostedTrees, Node, Tree, quantize_term
from scoreflow.operators.ordering import value_counts
from scoreflow.operators.quantiles import compute_quantile_cuts

log = logging.getLogger(__name__)

# These two limits bound the histogram size. With more distinct values, exact splits fall back to sorting.
MAX_EXACT_BINS = 30_000
MAX_DEPTH = 8


@dataclass(frozen=True)
class Settings:
    """Gradient boosting hyperparameters.

    Unless splits are exact, a feature's candidate thresholds are the upper edges of its ``max_bins``
    quantile bins.
    """

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 64

    def __post_init__(self) -> None:
        if (
            self.n_estimators < 1
            or self.learning_rate <= 0
            or not 1 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"{self} needs a tree, a positive rate and a depth of 1 to {MAX_DEPTH}"
            )
        if self.max_bins < 2:
            raise ValueError(f"{self} needs at least two bins")


class _TreeBuilder:
    """Builds one model's trees, adding one level to the current tree per pass."""

    def __init__(self, model_no: int, settings: Settings) -> None:
        self.model_no, self.settings = model_no, settings
        self.trees: list[Tree] = []
        self._planned = settings.n_estimators
        self._begin_tree()

    def _begin_tree(self) -> None:
        self.draft, self._depth = (
            PartialTree(self.model_no, (Node(leaf_value=0.0),), range(1)),
            0,
        )

    def lacks(self, tree_count: int) -> bool:
        return len(self.trees) < min(tree_count, self._planned)

    def stop(self) -> None:
        self._planned = len(self.trees)

    def deepen(self, splits: dict[int, Split]) -> Tree | None:
        """Apply one level of splits to the current tree. Return the tree if complete, otherwise ``None``."""
        nodes = list(self.draft.tree)
        for node_no, split in sorted(splits.items()):
            nodes[node_no] = Node(
                split.feature, split.threshold, len(nodes), len(nodes) + 1
            )
            nodes += [self._leaf(split.left), self._leaf(split.right)]
        self._depth += 1
        if splits and self._depth < self.settings.max_depth:
            self.draft = PartialTree(
                self.model_no, tuple(nodes), range(len(self.draft.tree), len(nodes))
            )
            return None
        self.trees.append(tuple(nodes))
        self._begin_tree()
        return self.trees[-1]

    def _leaf(self, stats: GradientStats) -> Node:
        newton_step = stats.residual / stats.curvature if stats.curvature else 0.0
        return Node(leaf_value=quantize_term(self.settings.learning_rate * newton_step))


class BoostingSession:
    """Trains several models on the same data, sharing each pass between them."""

    def __init__(
        self, split_finder: SplitFinder, base_score: float, settings: Sequence[Settings]
    ) -> None:
        self._finder = split_finder
        self._base_score = base_score
        self._growers = [
            _TreeBuilder(model_no, config) for model_no, config in enumerate(settings)
        ]

    def grow_to(self, tree_count: int) -> list[BoostedTrees]:
        """Train each model to ``tree_count`` trees and return all models.

        A model has fewer trees if it was stopped or reached its ``n_estimators`` first.
        """
        while active := [
            builder for builder in self._growers if builder.lacks(tree_count)
        ]:
            for builder, splits in zip(
                active, self._finder.best_splits([b.draft for b in active])
            ):
                if completed_tree := builder.deepen(splits):
                    self._finder.add_tree(builder.model_no, completed_tree)
                    if not builder.lacks(builder.settings.n_estimators):
                        self.stop(builder.model_no)
        return [
            BoostedTrees(self._base_score, tuple(b.trees[:tree_count]))
            for b in self._growers
        ]

    def stop(self, model_no: int) -> None:
        """Stop training the given model."""
        self._growers[model_no].stop()
        self._finder.drop_model(model_no)


@dataclass(frozen=True)
class Trainer:
    """Fits models to ``rows``, which must have a ``label`` and ``features`` with no missing values.

    Trees are built sequentially, level by level, so every split uses the current residuals.
    Candidate thresholds are quantiles or, with ``exact``, all distinct values.
    """

    rows: DataFrame
    exact: bool = False
    max_exact_bins: int = MAX_EXACT_BINS
    _known_ends: dict[int, list[np.ndarray] | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def fit(self, settings: Settings = Settings()) -> BoostedTrees:
        """Fit one model."""
        return self.fit_many([settings])[0]

    def fit_many(self, settings: Sequence[Settings]) -> list[BoostedTrees]:
        """Fit one model per configuration.

        Configurations that differ only in ``n_estimators`` share one fit, truncated to each tree count.
        """
        largest_configs: dict[Settings, Settings] = {}
        for config in sorted(settings, key=lambda config: config.n_estimators):
            largest_configs[replace(config, n_estimators=1)] = config
        with self.growing(list(largest_configs.values())) as session:
            models = dict(
                zip(
                    largest_configs,
                    session.grow_to(max(config.n_estimators for config in settings)),
                )
            )
        return [
            models[replace(config, n_estimators=1)].first(config.n_estimators)
            for config in settings
        ]

    @contextmanager
    def growing(self, settings: Sequence[Settings]) -> Iterator[BoostingSession]:
        """Open a session with one model per configuration; the rows stay cached until the context exits."""
        if len({config.max_bins for config in settings}) != 1:
            raise ValueError(
                "models that are fitted together must have the same max_bins"
            )
        positives, negatives = self._label_counts
        if not (positives and negatives):
            log.warning(
                "the training rows don't hold both labels, so the model is constant"
            )
            yield BoostingSession(
                NoOpSplitFinder(),
                quantize_term(math.log((positives + 0.5) / (negatives + 0.5))),
                settings,
            )
            return
        base_score = quantize_term(math.log(positives / negatives))
        row_count = positives + negatives
        base_scores = [base_score] * len(settings)
        bin_edges = self.bin_ends(settings[0].max_bins)
        if bin_edges is None:
            with SortedRows(self.rows, row_count, base_scores) as sorted_rows:
                yield BoostingSession(
                    ExactSplitFinder(sorted_rows), base_score, settings
                )
        else:
            with BinnedRows(
                self.rows, row_count, bin_edges, base_scores
            ) as binned_rows:
                yield BoostingSession(
                    HistogramSplitFinder(binned_rows), base_score, settings
                )

    def bin_ends(self, max_bins: int) -> list[np.ndarray] | None:
        """Return each feature's upper bin edges: quantiles, or all distinct values for exact splits.

        Returns ``None`` if exact splits would need more than ``max_exact_bins`` bins in total.
        """
        if max_bins not in self._known_ends:
            self._known_ends[max_bins] = self._find_ends(max_bins)
        return self._known_ends[max_bins]

    @cached_property
    def _label_counts(self) -> tuple[int, int]:
        return tuple(
            self.rows.agg(F.count_if("label"), F.count_if(~F.col("label"))).first()
        )

    def _find_ends(self, max_bins: int) -> list[np.ndarray] | None:
        columns = [
            f"features.{name}" for name in self.rows.schema["features"].dataType.names
        ]
        if not self.exact:
            return compute_quantile_cuts(self.rows, columns, max_bins)
        distinct_values = value_counts(self.rows, columns).take(self.max_exact_bins + 1)
        if len(distinct_values) > self.max_exact_bins:
            return None
        return [
            np.unique([row.value for row in distinct_values if row.column_no == i])
            for i in range(len(columns))
        ]
