"""Connected components: union-find for a task's local edges, and a distributed algorithm for the full graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.session import reliable_checkpoint


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge. ``roots`` and the result map each node to its set's minimum node."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node's minimum lower neighbour, checkpointed so Spark can split skewed join partitions."""
    return reliable_checkpoint(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))
    ).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _min_neighbours(edges, "node"), F.col("low") == F.col("node"), "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.where("is_leaf = 1 AND degree > 1").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges where ``high`` > ``low``.

    The root is the component's minimum node and has no row of its own. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. The edge count never
    increases, and a path of length n converges in O(log n) steps.
    """
    edges = reliable_checkpoint(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(
            _small_star(reliable_checkpoint(_large_star(edges)))
        )
    return edges.selectExpr("high AS node", "low AS root")
