"""Builders for small corpora. All texts and vectors are synthetic test data."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "node",
    "hash",
    "size",
    "first",
    "vector",
    "_salt",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], dtype: str = "float"
) -> DataFrame:
    return make_df(spark, rows, f"vec_id bigint, embedding array<{dtype}>")


def with_clashes(rows: DataFrame, *more: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *more]}
    )


def preserves_conflicting_columns(rows: DataFrame) -> bool:
    table = rows.toArrow()
    return all(set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS)


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(f"w{rng.randrange(2000)}" for _ in range(num_words))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
