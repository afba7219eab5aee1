"""Iterative graph algorithms. Each takes O(log n) iterations and materializes every iteration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from rowtide.operators.keyed import skew_safe_join, salt
from rowtide.session import fits_one_task
from rowtide.workspace import materialize


def with_min_per_key(
    df: DataFrame, key: Sequence[str], column: str, *, is_small: bool
) -> DataFrame:
    """Add the per-key minimum of ``column`` as ``lowest``, without sending a hot key to one task.

    Set ``is_small`` if the row count is known to be low, so that the minimums are broadcast.
    Otherwise the keys are salted.
    """
    if is_small:
        return df.join(
            broadcast(df.groupBy(*key).agg(F.min(column).alias("lowest"))), [*key]
        )
    salted = df.withColumn("_salt", salt(df, [column]))
    partial_mins = salted.groupBy(*key, "_salt").agg(F.min(column).alias("lowest"))
    key_mins = partial_mins.withColumn(
        "lowest", F.min("lowest").over(Window.partitionBy(*key))
    )
    return salted.join(key_mins, [*key, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map each node to its root, the minimum node of its connected component.

    Input and output both have the columns ``node`` and ``parent``, with ``parent < node``. Each
    combination of ``scope`` values defines a separate graph. Roots have no output row.

    A leaf, whose only edge leads to its parent, shares that parent's root. Leaves usually make up
    most of the graph, so they are excluded from the iteration and joined back afterwards.
    """
    columns = [*scope, "node", "parent"]
    edges = materialize(edges.select(*columns).distinct())
    leaves = materialize(
        _compute_node_stats(edges, scope)
        .filter("degree = 1 AND parent < node")
        .drop("degree")
    )
    core_edges = _contract_to_stars(edges.join(leaves, columns, "anti"), scope)
    roots = core_edges.selectExpr(*scope, "node AS parent", "parent AS root")
    leaf_roots = skew_safe_join(leaves, roots, [*scope, "parent"], spread_by=["node"])
    return core_edges.union(
        leaf_roots.selectExpr(*scope, "node", "coalesce(root, parent)")
    )


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope, "stack(2, node, parent, parent, node) AS (node, other)"
    )


def _compute_node_stats(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each node's ``degree`` and its minimum neighbour as ``parent``."""
    edges_by_node = _symmetrize_edges(edges, scope).groupBy(*scope, "node")
    return edges_by_node.agg(count("*").alias("degree"), F.min("other").alias("parent"))


def _contract_to_stars(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Alternate large-star and small-star steps until convergence. The edge count never grows.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    key = [*scope, "node"]
    edges = materialize(edges)
    is_small = fits_one_task(edges.sparkSession, 2 * edges.count())
    while (
        not _compute_node_stats(edges, scope)
        .filter("degree > 1 AND parent < node")
        .isEmpty()
    ):
        neighbours = with_min_per_key(
            _symmetrize_edges(edges, scope), key, "other", is_small=is_small
        )
        large_star = neighbours.filter("other > node").selectExpr(
            *scope, "other AS node", "least(node, lowest) AS parent"
        )
        small_star = with_min_per_key(
            large_star, key, "parent", is_small=is_small
        ).selectExpr(
            *scope, "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        edges = materialize(small_star.distinct())
    return edges


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``next`` from every ``link`` to the end of its chain using pointer doubling.

    ``next`` references another link or is null. Chains may merge but must not contain cycles. In
    the result, ``value`` comes from the chain's last link and ``length`` is the number of links up
    to and including it. Other columns are unchanged.
    """
    links = materialize(links.withColumn("length", lit(1).cast("long")))
    while not (unresolved := links.filter("next IS NOT NULL")).isEmpty():
        successors = links.selectExpr(
            "link AS next", "struct(next, value, length) AS onward"
        )
        advanced = skew_safe_join(
            unresolved, successors, ["next"], spread_by=["link"]
        ).selectExpr(
            "* EXCEPT (next, value, length, onward)",
            "onward.next",
            "onward.value",
            "length + onward.length AS length",
        )
        links = materialize(links.filter("next IS NULL").unionByName(advanced))
    return links.drop("next")
