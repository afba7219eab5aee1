"""Mix sources to target weights using hash-threshold sampling.

To sample a source at 2.4 times its size, every document is included twice, and documents whose
hash is at most a threshold are included a third time. To find the threshold, sizes are aggregated
by source and hash bucket; only the bucket that exhausts the budget is subdivided, until it holds
one document. Documents are never sorted or shuffled, and a skewed source shuffles only one small
histogram per task.

All budgets use the same hash, so samples are nested: a smaller mix is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.llm.frames import unwrap_rows, wrap_rows
from rowtide.operators.keyed import skew_safe_join
from rowtide.workspace import materialize

_HASH_BITS = 60
_BUCKET_BITS = 10

WeightFunction = Callable[[Column], Column]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted sources get weight 0."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return coalesce(*cases, lit(0))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit(list(map(float, cycle))), source_index % len(cycle))

    return get_weight


@dataclass(frozen=True)
class SourceMixture:
    """A sampling plan that sets the number of copies of each document, for one or more budgets.

    ``sources`` has one row per source and ``budget``, with its ``source_size``, its ``target``, the
    number of full ``passes`` over it, and the hash ``threshold`` of the final, partial pass.
    """

    sources: DataFrame
    budgets: Sequence[float]
    inputs: Mapping[str, Column]

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: WeightFunction,
        *,
        size: Column,
        id_column: str = "doc_id",
        source_column: str = "source",
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 3,
        seed: int = 0,
    ) -> SourceMixture:
        """Allocate each budget, a multiple of the total corpus size, across sources by weight.

        Each target is capped at ``max_repeats`` times its source's size, and the excess is
        redistributed to the other sources. Documents are never split, so each source ends up within
        half a document of its target. Null is treated as its own source, and null or negative sizes
        count as 0. Rows with the same id, including null, are sampled together. The result is
        deterministic for the same rows and seed, regardless of partitioning.
        """
        source = col(source_column).cast("string")
        inputs = {
            "key": struct(source.alias("source")),
            "size": greatest(size.cast("long"), lit(0)),
            "hash": shiftrightunsigned(xxhash64(lit(seed), id_column), 64 - _HASH_BITS),
        }
        hashed_df = materialize(wrap_rows(documents, **inputs).drop("row"))
        source_sizes = hashed_df.groupBy("key").agg(F.sum("size").alias("source_size"))
        budgets = list(dict.fromkeys(map(float, budgets)))
        targets = materialize(
            _allocate_budgets(source_sizes, weights, budgets, max_repeats)
        )
        plan_df = targets.join(
            _compute_sampling_thresholds(hashed_df, targets), ["key", "budget"], "left"
        )
        return cls(materialize(plan_df.fillna(-1, "threshold")), budgets, inputs)

    def with_copies(
        self, documents: DataFrame, budget: float | None = None
    ) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, the number of times the row is sampled.

        Existing columns with these names are overwritten. ``budget`` defaults to the first planned
        budget. Sources missing from the plan get null, null and 0, respectively.
        """
        added_columns = {
            name: col(name) for name in ("source_size", "target", "copies")
        }
        return unwrap_rows(self._with_plan(documents, budget), **added_columns)

    def take(self, documents: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the sampled rows unchanged, each repeated by its count from `with_copies`."""
        planned_df = self._with_plan(documents, budget)
        return unwrap_rows(
            planned_df.select("row", explode(array_repeat(lit(0), "copies")))
        )

    def _with_plan(self, documents: DataFrame, budget: float | None) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(f"the mix was planned for the budgets {self.budgets}")
        sources = self.sources.filter(col("budget") == budget)
        joined_df = skew_safe_join(
            wrap_rows(documents, **self.inputs), sources, ["key"], spread_by=["hash"]
        )
        return joined_df.withColumn(
            "copies", expr("coalesce(passes + int(hash <= threshold), 0)")
        )


def _allocate_budgets(
    source_sizes: DataFrame,
    weights: WeightFunction,
    budgets: list[float],
    max_repeats: int,
) -> DataFrame:
    """Allocate budgets by water-filling: each source gets ``level * weight``, up to its cap.

    Sources saturate in ascending order of cap / weight. For each source, assuming that all earlier
    ones are saturated gives a lower bound on the level. The true level is the largest such bound.
    """
    weight = greatest(weights(col("key.source")).cast("double"), lit(0))
    weighted_df = source_sizes.withColumns(
        {"weight": weight, "cap": col("source_size") * max_repeats}
    )
    budgets_df = weighted_df.withColumn("budget", explode(lit(budgets)))
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "key"
    )
    saturated_size = F.sum("cap").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    desc_window = budget_window.orderBy(
        try_divide("cap", "weight").desc_nulls_first(), desc("key")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_target = col("budget") * F.sum("source_size").over(budget_window)
    levels_df = budgets_df.withColumn(
        "level", try_divide(total_target - saturated_size, remaining_weight)
    )
    target = least(
        "cap", zeroifnull(F.max("level").over(budget_window)) * col("weight")
    )
    passes = expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
    targets = levels_df.select("key", "budget", "source_size", target.alias("target"))
    return targets.withColumn("passes", passes)


def _compute_sampling_thresholds(hashed_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the inclusive hash threshold for each source and budget that has a partial pass."""
    pending_df = targets.selectExpr(
        "key", "budget", "0L AS prefix", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    cumulative_window = Window.partitionBy("key", "prefix").orderBy("bucket")
    threshold_dfs = []
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        candidates = skew_safe_join(
            hashed_df.filter("size > 0").withColumn(
                "prefix", shiftright("hash", shift)
            ),
            pending_df.select("key", "prefix"),
            ["key", "prefix"],
            spread_by=["hash"],
            how="semi",
        )
        bucket = shiftright("hash", shift - _BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("key", "prefix", bucket).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        cumulative_df = histogram.withColumn(
            "below", F.sum("size").over(cumulative_window) - col("size")
        )
        joined_df = cumulative_df.join(pending_df, ["key", "prefix"])
        boundaries = materialize(
            joined_df.filter("below < wanted AND wanted <= below + size")
        )
        threshold_expr = "if(2 * (wanted - below) >= size, high, low - 1) AS threshold"
        threshold_dfs.append(
            boundaries.filter("low = high").selectExpr("key", "budget", threshold_expr)
        )
        pending_df = boundaries.filter("low < high").selectExpr(
            "key", "budget", "bucket AS prefix", "wanted - below AS wanted"
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)
