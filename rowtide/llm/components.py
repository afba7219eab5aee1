"""Group near-duplicates into connected components without materializing every edge."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from rowtide.operators.graphs import connected_components, with_min_per_key


class UnionFind:
    """Task-local union-find that reduces any number of input edges to one edge per node."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_min(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add ``lowest``, the minimum of ``column`` over each node's connected component, itself included.

    ``nodes`` has one row per ``node``. ``edges`` has ``node`` and ``other``, with no self-loops.
    """
    parent_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    joined = nodes.join(connected_components(parent_edges), "node", "left")
    with_roots = joined.withColumn("parent", coalesce("parent", "node"))
    return with_min_per_key(with_roots, ["parent"], column, is_small=False).drop(
        "parent"
    )
