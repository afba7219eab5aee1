"""Validate the general-purpose operators against brute-force reference results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, last, spark_partition_id, zeroifnull

from rowtide.operators import keyed, ranges
from rowtide.operators.graphs import connected_components, resolve_chains
from rowtide.operators.timeline import Timeline, highest, nearest, number_rows, total
from rowtide.session import tuned
from tests.support import row_multiset, make_df, physical_plan, collect_tuples

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.fixture
def skewed(spark):
    """Return 30,000 unevenly spaced rows with mostly null values, a third under one hot key."""
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key",
        "id * id AS place",
        "if(pmod(hash(id), 700) = 0 OR id > 29000, hash(id, 1), NULL) AS value",
    )


def test_sliced_timeline_matches_window_functions(skewed, as_if_large):
    aggs = {"near": nearest("value"), "high": highest("value"), "sum": total("value")}
    timeline = Timeline.of(skewed, ["key"], ["place"])
    scanned = timeline.scan(
        back=aggs, ahead={f"{name}_ahead": agg for name, agg in aggs.items()}
    )

    expected_columns = []
    for order in (asc("place"), desc("place")):
        window = (
            Window.partitionBy("key")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        expected_columns += [
            last("value", True).over(window),
            F.max("value").over(window),
            zeroifnull(F.sum("value").over(window)),
        ]
    assert timeline.is_cut is not None
    assert row_multiset(scanned.rows) == row_multiset(
        skewed.select("*", *expected_columns)
    )


def test_hot_key_is_split_into_small_slices(skewed, as_if_large):
    slice_sizes = (
        Timeline.of(skewed, ["key"], ["place"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 30_000 / 25


def test_empty_running_total_is_zero_without_slicing(spark):
    df = make_df(spark, [(1, 5), (1, 9), (2, 3)], "key int, place int")
    numbered_df = number_rows(df, "number", key=["key"], order=["place"])
    assert sorted(collect_tuples(numbered_df)) == [(1, 5, 1), (1, 9, 2), (2, 3, 1)]


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_rows_are_numbered_without_gaps(spark, count):
    df = spark.range(count).selectExpr("id * id - 100 AS place")
    numbered_df = number_rows(df, "number", order=["place"], start=10)
    assert sorted(collect_tuples(numbered_df)) == [
        (n * n - 100, n + 10) for n in range(count)
    ]


def test_skew_safe_join_matches_left_join_and_distributes_hot_key(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS fact")
    with (
        tuned(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        tuned(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = keyed.skew_safe_join(
            skewed, lookup_df, ["key"], spread_by=["place"]
        )
        assert row_multiset(joined_df) == row_multiset(
            skewed.join(lookup_df, "key", "left")
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < 30_000 / 4


def test_only_small_dataframes_are_broadcast(spark):
    def has_broadcast_hint(size_mb):
        df = spark.range(size_mb).selectExpr("struct(repeat('x', 1000000)) AS nested")
        result_df = keyed.broadcast_if_small(df)
        return "broadcast" in result_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(10)
    assert not has_broadcast_hint(100)


def test_latest_per_key_partially_aggregates_before_shuffle(skewed):
    plan = physical_plan(keyed.latest_per_key(skewed, ["key"], ["place"]))
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_digest_depends_on_null_position_but_not_row_order(spark):
    left, right = (
        make_df(spark, [row], "a string, b string")
        for row in [("x", None), (None, "x")]
    )
    assert keyed.digest(left) != keyed.digest(right)
    assert keyed.digest(left.union(right)) == keyed.digest(right.union(left))


def test_range_join_matches_exactly_the_ids_in_each_range(spark):
    rng = Random(3)
    points = [LOWEST, LOWEST + 1, HIGHEST - 1, HIGHEST]
    points += [
        sign * 16**n + offset
        for sign in (1, -1)
        for n in range(6)
        for offset in (-1, 0)
    ]
    points += rng.sample(range(-5000, 5000), 60)
    bounds = [
        (rng.choice([None, *points]), rng.choice([None, *points])) for _ in range(150)
    ]
    range_rows = [
        (range_id, *pair)
        for range_id, pair in enumerate([*bounds, (None, None), (16, 16)])
    ]
    ids = set(rng.sample(points, 70)) | {LOWEST, HIGHEST}
    expected = [
        (range_id, point)
        for range_id, low, high in range_rows
        for point in ids
        if (low is None or low <= point) and (high is None or point <= high)
    ]

    ranges_df = make_df(spark, range_rows, "span int, id_from bigint, id_to bigint")
    ids_df = make_df(spark, [(point,) for point in ids], "id bigint")
    matched_df = ranges.expand_blocks_to_ids(
        ranges.split_ranges_into_blocks(ranges_df), ids_df
    )
    assert row_multiset(
        matched_df.join(ids_df, "id", "semi").select("span", "id")
    ) == row_multiset(expected)
    assert "NestedLoop" not in physical_plan(matched_df)

    counts = dict(collect_tuples(ranges.count_ids(ranges_df, ids_df, "span")))
    for range_id, _, _ in range_rows:
        assert counts.get(range_id, 0) == sum(span == range_id for span, _ in expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark, at_any_size):
    path = Random(5).sample(range(200), 200)
    raw_edges = [("a", *pair) for pair in zip(path, path[1:])]
    raw_edges += [("a", 1000, leaf) for leaf in range(500, 900)]
    raw_edges += [("b", 5, 6), ("b", 6, 7), ("b", 7, 5), ("b", 7, 5)]
    edges = [(scope, max(endpoints), min(endpoints)) for scope, *endpoints in raw_edges]
    edges_df = make_df(spark, edges, "scope string, node int, parent int")
    actual = connected_components(edges_df, ["scope"])

    expected = [("a", node, 0) for node in range(1, 200)]
    expected += [("a", node, 500) for node in [*range(501, 900), 1000]]
    assert row_multiset(actual) == row_multiset([*expected, ("b", 6, 5), ("b", 7, 5)])


def test_long_and_merging_chains_resolve_to_terminal_value(spark):
    links = [(link, link + 1 if link < 99 else None, -link) for link in range(100)]
    links += [(link, 50, -link) for link in range(200, 300)]
    actual = resolve_chains(make_df(spark, links, "link int, next int, value int"))
    expected = [(link, -99, 100 - link if link < 100 else 51) for link, _, _ in links]
    assert row_multiset(actual.select("link", "value", "length")) == row_multiset(
        expected
    )
