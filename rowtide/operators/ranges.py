"""Range joins on ids, implemented with equi-joins only.

Spark plans ``id BETWEEN id_from AND id_to`` as a nested loop join. To avoid that, each range is
split into aligned blocks of 1, 16, 256, ... ids, at most 30 of each size. An id belongs to exactly
one block of each size, so it matches each range that contains it exactly once, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit

from rowtide.operators.timeline import Timeline, total
from rowtide.session import split_count
from rowtide.workspace import materialize

BLOCK_COLUMNS = ("block_bits", "block")

_LOWER_BOUND = f"coalesce(id_from, {-(2**63)}L)"
_UPPER_BOUND = f"coalesce(id_to, {2**63 - 1}L)"
_UNSALTED_BITS = 8


def split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into one row per block, identified by `BLOCK_COLUMNS`.

    A block covers the ids for which ``id >> block_bits`` equals ``block``. ``id_from`` and
    ``id_to`` are inclusive, null means unbounded, and reversed bounds produce no blocks.
    """
    mask = "(shiftleft(1L, block_bits) - 1)"
    first_block = f"shiftright({_LOWER_BOUND}, block_bits) + if({_LOWER_BOUND} & {mask} = 0, 0, 1) AS _first"
    last_block = f"shiftright({_UPPER_BOUND}, block_bits) - if({_UPPER_BOUND} & {mask} = {mask}, 0, 1) AS _last"
    edge_span = "least(14, try_subtract(_last, _first))"
    edge_blocks = f"array_union(sequence(_first, _first + {edge_span}), sequence(_last - {edge_span}, _last))"
    has_no_larger_block = "(block & ~15L) < _first OR (block | 15L) > _last"
    return (
        ranges.selectExpr(
            "*", "explode(sequence(0, if(id_from = id_to, 0, 60), 4)) AS block_bits"
        )
        .selectExpr("*", first_block, last_block)
        .filter("_first <= _last")
        .selectExpr("*", f"explode({edge_blocks}) AS block")
        .filter(has_no_larger_block)
        .drop("id_from", "id_to", "_first", "_last")
    )


def expand_blocks_to_ids(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """Expand each block into one row per matching ``id`` in ``ids``, dropping `BLOCK_COLUMNS`.

    Single-id blocks pass through without an existence check. This skips the join for the most
    common and most skewed case; callers match the result against the table later anyway.
    """
    blocks = materialize(blocks)
    single_id_rows = (
        blocks.filter("block_bits = 0")
        .withColumn("id", col("block"))
        .drop(*BLOCK_COLUMNS)
    )
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return single_id_rows
    overlaps_ids = f"block BETWEEN shiftright({min_id}L, block_bits) AND shiftright({max_id}L, block_bits)"
    multi_id_blocks = blocks.filter(f"block_bits > 0 AND {overlaps_ids}")
    bit_widths = sorted(multi_id_blocks.agg(collect_set("block_bits")).first()[0])
    if not bit_widths:
        return single_id_rows

    # Replicate large blocks across salts so that their ids are not all joined in one task.
    max_salts = split_count(ids.sparkSession)
    salt_count = f"least({max_salts}L, shiftleft(1L, greatest(block_bits - {_UNSALTED_BITS}, 0)))"
    salted_blocks = multi_id_blocks.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS _salt"
    )
    salted_ids = ids.select(
        "id", explode(lit(bit_widths)).alias("block_bits")
    ).selectExpr(
        "*",
        "shiftright(id, block_bits) AS block",
        f"pmod(xxhash64(id), {salt_count}) AS _salt",
    )
    return single_id_rows.unionByName(
        salted_ids.join(salted_blocks, [*BLOCK_COLUMNS, "_salt"]).drop(
            *BLOCK_COLUMNS, "_salt"
        )
    )


def count_ids(ranges: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Compute ``id_count`` for each ``key`` in ``ranges`` as the difference of two running counts.

    The cost is independent of range width. Ranges with reversed bounds are omitted.
    """
    endpoints = ranges.filter(f"{_LOWER_BOUND} <= {_UPPER_BOUND}").selectExpr(
        key, f"stack(2, {_LOWER_BOUND}, -1, {_UPPER_BOUND}, 1) AS (id, side)"
    )
    points = endpoints.unionByName(
        ids.selectExpr("id", "0 AS side"), allowMissingColumns=True
    )
    timeline = Timeline.of(points, [], ["id", "side", key])
    running_counts = timeline.scan(
        back={"ids_before": total("int(side = 0)")}
    ).rows.filter("side != 0")
    return running_counts.groupBy(key).agg(expr("sum(side * ids_before) AS id_count"))
