"""Refit a model's leaf values on new samples without changing its splits."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from scoreflow.models.blocks import BinnedRows, Block, gradients
from scoreflow.models.trees import (
    BoostedTrees,
    Node,
    Tree,
    leaf_indices,
    predict_leaf_indices,
)


def _leaf_sums(block: Block, tree: Tree) -> np.ndarray:
    """Compute each leaf's row count, residual sum and Hessian sum for one block, indexed by node."""
    leaves = predict_leaf_indices(tree, block.matrix)
    weight_arrays = (None, *gradients(block.labels, block.margins(0)))
    return np.array(
        [np.bincount(leaves, weights, len(tree)) for weights in weight_arrays]
    )


def refit_leaves(
    df: DataFrame, model: BoostedTrees, learning_rate: float
) -> tuple[BoostedTrees, list[list[int]]]:
    """Refit the leaf values on a DataFrame with ``features`` and ``label``, in one pass per tree.

    Each leaf is set to its Newton step times ``learning_rate``, or 0 if its Hessian sum is zero.
    Returns the new model and, for each tree, the row count per node (zero for split nodes).
    """
    split_nodes = [
        node for tree in model.trees for node in tree if node.leaf_value is None
    ]
    # Using the model's thresholds as bin edges routes each row to the same leaf as its raw values would.
    edges = [
        np.unique(
            [
                np.inf,
                *(node.threshold for node in split_nodes if node.feature == feature),
            ]
        )
        for feature in range(len(df.schema["features"].dataType))
    ]
    trees, node_row_counts = [], []
    with BinnedRows(df, df.count(), edges, [model.base_score]) as binned_rows:
        for tree in model.trees:
            sums = binned_rows.total(
                partial(_leaf_sums, tree=binned_rows.for_blocks(tree)), (3, len(tree))
            )
            counts, residuals, hessians = sums.tolist()
            nodes = list(tree)
            for node_no in leaf_indices(tree):
                value = (
                    learning_rate * residuals[node_no] / hessians[node_no]
                    if hessians[node_no]
                    else 0.0
                )
                nodes[node_no] = Node(leaf_value=value)
            binned_rows.add_tree(0, nodes)
            trees.append(tuple(nodes))
            node_row_counts.append([int(count) for count in counts])
    return BoostedTrees(model.base_score, tuple(trees)), node_row_counts
