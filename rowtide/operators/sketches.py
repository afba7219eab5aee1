"""Approximate statistics from mergeable sketches, used to size and tune the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    to_date,
    xxhash64,
)

from rowtide.functions.times import to_millis
from rowtide.model import LOG_PARTITION_KEY, POSITION_KEY
from rowtide.operators import envelopes
from rowtide.operators.changes import select_dml_changes

# Sketch sizes and their error bounds.
_HLL_BITS = 14  # 0.8% standard error
_LAG_SKETCH_SIZE = 2048  # rank error within 0.15%
_ID_SKETCH_SIZE = 8192  # rank error within 0.04%
_MAX_TRACKED_IDS = 10_000  # count error within 0.025% of the partition size
_FINGERPRINTS_PER_ID = 256  # false positive rate of at most 0.4%

_SHARD_BITS = 20
_MERGE_BUCKETS = 1024

# Parquet options that encode a sorted list as bit-packed deltas.
DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def _merge_bucket() -> Column:
    """Return the bucket for a two-stage merge, so no single task receives all upstream sketches."""
    return spark_partition_id() % _MERGE_BUCKETS


def daily_id_sketches(row_changes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each day's changed ids, mergeable across any set of days."""
    commit_day = to_date("committed_at").alias("commit_day")
    partials = select_dml_changes(row_changes).groupBy(commit_day, _merge_bucket())
    partials = partials.agg(hll_sketch_agg("id", _HLL_BITS).alias("ids"))
    return partials.groupBy("commit_day").agg(hll_union_agg("ids").alias("ids"))


def distinct_ids_by_day(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct ids per day (``ids_day``) and in the trailing ``days`` (``ids_period``)."""
    periods = sketches.selectExpr(
        "ids",
        f"posexplode(sequence(unix_date(commit_day), unix_date(commit_day) + {days - 1}))",
    ).selectExpr(
        "ids", "pos = 0 AS is_last_day", "date_from_unix_date(col) AS commit_day"
    )
    estimates = periods.groupBy("commit_day").agg(
        expr("max(if(is_last_day, hll_sketch_estimate(ids), NULL)) AS ids_day"),
        expr("hll_sketch_estimate(hll_union_agg(ids)) AS ids_period"),
    )
    return estimates.filter("ids_day IS NOT NULL")


def _quantile(sketch_column: str, rank: float | list[float]) -> Column:
    return kll_sketch_get_quantile_bigint(sketch_column, lit(rank))


def capture_lag(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of commit-to-message lag in milliseconds, per topic and day."""
    changes = envelopes.parse_envelopes(messages).filter(
        f"{envelopes.OP_COLUMN} != 'r'"
    )
    committed_ms = envelopes.get_source_integer("ts_ms").alias("committed_ms")
    timestamps = (
        changes.select(*POSITION_KEY, "msg_time", committed_ms)
        .filter("committed_ms >= 0")
        .distinct()
    )
    lag_ms = to_millis(col("msg_time")) - col("committed_ms")
    partials = timestamps.groupBy(
        "topic", to_date("msg_time").alias("msg_day"), _merge_bucket()
    ).agg(
        count("*").alias("message_count"),
        kll_sketch_agg_bigint(lag_ms, _LAG_SKETCH_SIZE).alias("lags"),
        F.max(lag_ms).alias("max_ms"),
    )
    merged = partials.groupBy("topic", "msg_day").agg(
        F.sum("message_count").alias("message_count"),
        kll_merge_agg_bigint("lags").alias("lags"),
        F.max("max_ms").alias("max_ms"),
    )
    percentiles = (
        _quantile("lags", pct / 100).alias(f"p{pct}_ms") for pct in (50, 95, 99)
    )
    return merged.select("topic", "msg_day", "message_count", *percentiles, "max_ms")


def hot_ids(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find hot keys: customer ids with at least ``min_share`` of a partition's valid messages.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    ids = (
        envelopes.decode(messages, envelopes.ID_SCHEMA)
        .select(*POSITION_KEY, "id")
        .distinct()
    )
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_IDS, 40 * top_k)
    partials = ids.groupBy(*LOG_PARTITION_KEY, _merge_bucket()).agg(
        expr(f"approx_top_k_accumulate(id, {max_tracked}) AS ids"),
        count("*").alias("messages"),
    )
    merged = partials.groupBy(*LOG_PARTITION_KEY).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(ids, {max_tracked}), {top_k}) AS top"
        ),
        F.sum("messages").alias("partition_messages"),
    )
    top_ids = inline("top").alias("id", "estimated_messages")
    candidates = merged.select(*LOG_PARTITION_KEY, top_ids, "partition_messages")
    return candidates.filter(
        col("estimated_messages") >= threshold * col("partition_messages")
    )


def _fingerprint(hash_space: int) -> Column:
    return pmod(xxhash64("id"), hash_space).alias("fingerprint")


def daily_fingerprints(versions: DataFrame) -> DataFrame:
    """Build a membership index of each day's ids as sharded, sorted lists of short hashes.

    The hash space is sized for the day with the most ids. With `DELTA_ENCODING`, each hash takes
    just over a byte. Unlike one Bloom filter per day, this index can be probed for all days with
    a single equi-join.
    """
    ids = versions.select(to_date("updated_at").alias("partition_day"), "id")
    daily_counts = ids.groupBy("partition_day").agg(
        approx_count_distinct("id").alias("ids")
    )
    hash_space = _FINGERPRINTS_PER_ID * (daily_counts.agg(F.max("ids")).first()[0] or 1)
    shard = shiftright("fingerprint", _SHARD_BITS).alias("shard")
    # Each shard covers a fixed hash range, which bounds the size of its list.
    shards = (
        ids.select("partition_day", _fingerprint(hash_space))
        .groupBy("partition_day", shard)
        .agg(
            expr(
                f"sort_array(collect_set(int(fingerprint % {2**_SHARD_BITS}))) AS hashes"
            )
        )
    )
    return shards.withColumn("space", lit(hash_space).cast("long"))


def candidate_days(fingerprints: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the days that may contain each id, with few false positives and no false negatives."""
    hash_space = fingerprints.agg(F.max("space")).first()[0] or 1
    index_entries = fingerprints.select(
        "partition_day", "shard", explode("hashes").alias("hash")
    )
    index_entries = index_entries.selectExpr(
        "partition_day", f"shiftleft(shard, {_SHARD_BITS}) + hash AS fingerprint"
    )
    lookup_keys = ids.select("id", _fingerprint(hash_space)).distinct()
    return lookup_keys.join(index_entries, "fingerprint").select("id", "partition_day")


def balanced_id_ranges(df: DataFrame, num_chunks: int) -> DataFrame:
    """Return up to ``num_chunks`` ``id`` ranges of roughly equal size, with exact row counts."""
    partials = df.groupBy(_merge_bucket()).agg(
        kll_sketch_agg_bigint("id", _ID_SKETCH_SIZE).alias("ids")
    )
    merged = partials.agg(
        kll_merge_agg_bigint("ids").alias("ids"), count("*").alias("parts")
    )
    ranks = [i / num_chunks for i in range(1, num_chunks + 1)]
    quantile_row = merged.filter("parts > 0").select(_quantile("ids", ranks)).first()
    upper_bounds = lit(sorted(set(quantile_row[0])) if quantile_row else [0])
    chunk_index = size(F.filter(upper_bounds, lambda bound: bound < col("id")))
    chunk_stats = df.groupBy(chunk_index.alias("chunk")).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
    )
    # Every bound is an existing id, so no chunk is empty and chunk numbers are consecutive.
    return chunk_stats.selectExpr(
        "chunk + 1 AS chunk_no", "first_id", "last_id", "row_count"
    )
