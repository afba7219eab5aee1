"""Tests for skewed joins on hot keys."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from rowtide.llm.frames import HotKeys
from rowtide.session import tuned
from tests.support import row_multiset, make_df


def test_skew_join_spreads_duplicates_across_partitions_and_aggregates_all_matches(
    spark,
):
    skewed_df = spark.range(0, 3200, 1, 32).selectExpr("least(id, 2) AS key")
    amounts_df = make_df(spark, [(1, 5), (2, 10), (2, 20)], "key long, amount long")
    hot_keys = HotKeys.of(
        skewed_df.groupBy("key").agg(count("*").alias("copies")), "key", 3200
    )
    with (
        tuned(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        tuned(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = hot_keys.join(
            skewed_df, amounts_df, how="left", gather=F.sum("amount").alias("total")
        )
        totals = row_multiset(joined_df.groupBy("key", "total").count())
        partition_counts = (
            joined_df.groupBy(spark_partition_id(), "total").count().collect()
        )
    assert totals == row_multiset([(0, None, 1), (1, 5, 1), (2, 30, 3198)])
    assert max(row["count"] for row in partition_counts) < 3200 / 3
