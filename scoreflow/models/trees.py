"""Gradient-boosted trees in the model registry's portable format."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NODE_SCHEMA = (
    "feature int, threshold double, left_node int, right_node int, leaf_value double"
)
MODEL_SCHEMA = f"base_score double, trees array<array<struct<{NODE_SCHEMA}>>>"

# Stored base scores and leaf values are multiples of this, so margins don't depend on summation order.
QUANTIZATION_STEP = 2.0**-21


class Node(NamedTuple):
    """A leaf with its value, or a split that routes a row left if the feature is at most the threshold."""

    feature: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]


def quantize_term(value: float) -> float:
    """Round ``value`` to the nearest multiple of ``QUANTIZATION_STEP``."""
    return round(value / QUANTIZATION_STEP) * QUANTIZATION_STEP


def leaf_indices(tree: Tree) -> list[int]:
    return [
        node_idx
        for node_idx, (*_, leaf_value) in enumerate(tree)
        if leaf_value is not None
    ]


def predict_leaf_indices(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return the index of the leaf each sample reaches; ``matrix`` has shape (n_features, n_samples)."""
    index_type = np.min_scalar_type(-len(tree)).type

    def traverse(node_idx: int):
        feature, threshold, left_node, right_node, leaf_value = tree[node_idx]
        if leaf_value is not None:
            return index_type(node_idx)
        left = traverse(left_node)
        right = traverse(right_node)
        # Branchless arithmetic on small integers is much faster than np.where().
        return left + (matrix[feature] > threshold).view(np.int8) * (right - left)

    return np.broadcast_to(traverse(0), matrix.shape[1])


def predict_tree(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return the tree's contribution to each sample's margin."""
    values = np.array([leaf_value or 0.0 for *_, leaf_value in tree])
    return values.take(predict_leaf_indices(tree, matrix))


@dataclass(frozen=True)
class BoostedTrees:
    """A classifier whose margin (log-odds) is ``base_score`` plus one leaf value from each tree."""

    base_score: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def from_row(cls, row: Mapping) -> BoostedTrees:
        """Deserialize a model from a collected row matching ``MODEL_SCHEMA``."""
        trees = tuple(
            tuple(Node(*(node[name] for name in Node._fields)) for node in tree)
            for tree in row["trees"]
        )
        return cls(row["base_score"], trees)

    def as_row(self) -> dict:
        """Serialize to a ``MODEL_SCHEMA`` row, rounding the base score and leaf values to ``QUANTIZATION_STEP``."""

        def serialize_node(node: Node) -> dict:
            if node.leaf_value is not None:
                node = Node(leaf_value=quantize_term(node.leaf_value))
            return node._asdict()

        trees = [[serialize_node(node) for node in tree] for tree in self.trees]
        return {"base_score": quantize_term(self.base_score), "trees": trees}

    @property
    def node_count(self) -> int:
        return sum(map(len, self.trees))

    @property
    def features_needed(self) -> int:
        """The minimum number of features a sample must have."""
        return max(
            (
                node.feature + 1
                for tree in self.trees
                for node in tree
                if node.leaf_value is None
            ),
            default=0,
        )

    def first(self, tree_count: int) -> BoostedTrees:
        """Return the model truncated to its first ``tree_count`` trees."""
        return BoostedTrees(self.base_score, self.trees[:tree_count])

    def staged_margins(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the margins before the first tree and after each tree; the same array is updated in place."""
        margins = np.full(matrix.shape[1], self.base_score, float)
        yield margins
        for tree in self.trees:
            margins += predict_tree(tree, matrix)
            yield margins

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds; ``matrix`` has shape (n_features, n_samples)."""
        *_, margins = self.staged_margins(matrix)
        return margins
