"""Results of merging a message log into the target table, and anomalies that need repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_date
from pyspark.sql.types import StructType

from rowtide.functions.json_values import STRICT_DECODER
from rowtide.functions.times import window_start
from rowtide.model import (
    COMMIT_INTERVAL_SECONDS,
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    POSITION_KEY,
    UNAVAILABLE_PLACEHOLDER,
    VERSION_KEY,
)
from rowtide.operators.envelopes import (
    VERSION_KEY_SCHEMA,
    OP_COLUMN,
    deduplicate_for_merge,
    decode,
    add_payload_wrapper,
    get_source_integer,
)
from rowtide.operators.keyed import (
    DELETED_COLUMN,
    apply_changes,
    skew_safe_join,
    latest_per_key,
)
from rowtide.operators.timeline import Timeline, nearest
from rowtide.workspace import materialize


def compute_merged_rows(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows that result from merging ``messages`` into ``target``."""
    # Target rows have a null position, so they sort before all messages. A join would reference
    # the changes twice and therefore decode the log twice.
    initial_rows = target.withColumn(DELETED_COLUMN, lit(False))
    latest = deduplicate_for_merge(
        decode(messages).unionByName(initial_rows, allowMissingColumns=True)
    )
    return latest.filter(f"NOT {DELETED_COLUMN}").select(*target.columns)


def count_merge_outcomes(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Count inserted, replaced and deleted rows, and unmatched deletes, per message date."""
    changes = decode(messages, VERSION_KEY_SCHEMA).selectExpr(
        *VERSION_KEY,
        *POSITION_KEY,
        "date(msg_time) AS msg_day",
        f"NOT {DELETED_COLUMN} AS is_present",
    )
    # Target rows have a null position, so they sort before all messages.
    initial_rows = target.selectExpr(*VERSION_KEY, "true AS is_present")
    events = materialize(changes.distinct()).unionByName(
        initial_rows, allowMissingColumns=True
    )
    timeline = Timeline.of(events, VERSION_KEY, POSITION_KEY)
    outcomes = timeline.scan(back={"was_present": nearest("is_present")}).rows
    return (
        outcomes.filter("msg_day IS NOT NULL")
        .groupBy("msg_day")
        .agg(
            expr("count_if(is_present AND was_present IS NOT TRUE) AS inserted"),
            expr("count_if(is_present AND was_present) AS replaced"),
            expr("count_if(NOT is_present AND was_present) AS deleted"),
            expr(
                "count_if(NOT is_present AND was_present IS NOT TRUE) AS missed_deletes"
            ),
        )
    )


def compute_commit_impact(
    target: DataFrame,
    messages: DataFrame,
    interval_seconds: int = COMMIT_INTERVAL_SECONDS,
) -> DataFrame:
    """Count changed keys, affected day partitions and their stored rows per commit interval."""
    window = window_start(col("msg_time"), interval_seconds).alias("window_start")
    partition = to_date("updated_at").alias("day")
    changed_keys = (
        decode(messages, VERSION_KEY_SCHEMA).select(window, *VERSION_KEY).distinct()
    )
    affected_partitions = changed_keys.groupBy("window_start", partition).agg(
        count("*").alias("keys")
    )
    partition_sizes = target.groupBy(partition).agg(count("*").alias("rows"))
    return (
        affected_partitions.join(partition_sizes, "day", "left")
        .groupBy("window_start")
        .agg(
            F.sum("keys").alias("changed_keys"),
            count("*").alias("touched_days"),
            expr("coalesce(sum(rows), 0) AS stored_rows"),
        )
    )


def find_rows_of_deleted_ids(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Find rows that remain after the merge although the customer's latest message is a delete."""
    decoded = decode(messages).select(
        *POSITION_KEY, "msg_time", *CUSTOMER_COLUMNS, DELETED_COLUMN
    )
    changes = materialize(latest_per_key(decoded, VERSION_KEY, POSITION_KEY))
    latest = latest_per_key(
        changes.select("id", *POSITION_KEY, "msg_time", DELETED_COLUMN),
        ["id"],
        POSITION_KEY,
    )
    deleted_ids = latest.filter(DELETED_COLUMN).selectExpr(
        "id", "msg_time AS deleted_at"
    )
    merged = apply_changes(target, changes, VERSION_KEY)
    return skew_safe_join(
        merged, deleted_ids, ["id"], spread_by=["updated_at"], how="inner"
    )


def stale_overwrites(messages: DataFrame) -> DataFrame:
    """Find keys whose last message in the log has a lower source LSN than an earlier one.

    This means a redelivery or a message from another partition overwrote a newer change. Each key
    has the stale message's position and ``applied_lsn``, and the ``newest_lsn`` it overwrote.
    """
    lsn = get_source_integer("lsn").alias("applied_lsn")
    changes = decode(messages, VERSION_KEY_SCHEMA).select(
        *VERSION_KEY, *POSITION_KEY, lsn
    )
    max_lsn = F.max("applied_lsn").alias("newest_lsn")
    return latest_per_key(changes, VERSION_KEY, POSITION_KEY, max_lsn).filter(
        "applied_lsn < newest_lsn"
    )


def resolve_address_placeholders(target: DataFrame, messages: DataFrame) -> DataFrame:
    """Forward-fill the address for each message that has the unchanged-value placeholder.

    ``filled_from`` is ``message`` if an earlier message for the customer has the address,
    otherwise ``table`` if the customer has a version in the target, otherwise ``none``.
    """
    address_schema = StructType([CUSTOMER_SCHEMA["id"], CUSTOMER_SCHEMA["address"]])
    upserts = decode(messages, address_schema, STRICT_DECODER).filter(
        f"NOT {DELETED_COLUMN}"
    )
    known_expr = f"if(address <=> '{UNAVAILABLE_PLACEHOLDER}', NULL, struct(address, 'message' AS origin)) AS known"
    message_addresses = materialize(upserts.selectExpr("id", *POSITION_KEY, known_expr))
    # Target rows have a null position, so they sort before all messages.
    target_addresses = target.groupBy("id").agg(
        expr(
            "struct(max_by(address, updated_at) AS address, 'table' AS origin) AS known"
        )
    )
    placeholder_ids = message_addresses.filter("known IS NULL").select("id").distinct()
    events = message_addresses.unionByName(target_addresses, allowMissingColumns=True)
    events = skew_safe_join(
        events, placeholder_ids, ["id"], spread_by=POSITION_KEY, how="semi"
    )
    timeline = Timeline.of(materialize(events.distinct()), ["id"], POSITION_KEY)
    placeholder_rows = timeline.scan(back={"found": nearest("known")}).rows.filter(
        "known IS NULL"
    )
    return placeholder_rows.selectExpr(
        *POSITION_KEY,
        "id",
        "found.address",
        "coalesce(found.origin, 'none') AS filled_from",
    )


def decode_repairable_messages(
    quarantined: DataFrame, messages: DataFrame
) -> DataFrame:
    """Decode the quarantined messages that only lack their payload wrapper.

    ``applied`` is true where no later message, valid or repaired, has the same key.
    """
    repaired = materialize(
        decode(add_payload_wrapper(quarantined)).selectExpr(
            *POSITION_KEY, f"{OP_COLUMN} AS op", *CUSTOMER_COLUMNS
        )
    )
    columns = [*VERSION_KEY, *POSITION_KEY]
    position = struct(*POSITION_KEY)
    changes = (
        decode(messages, VERSION_KEY_SCHEMA)
        .select(*columns)
        .unionByName(repaired.select(*columns))
    )
    latest_positions = changes.groupBy(*VERSION_KEY).agg(F.max(position).alias("last"))
    matched_positions = materialize(
        latest_positions.join(
            repaired.select(*VERSION_KEY).distinct(), [*VERSION_KEY], "semi"
        )
    )
    joined = skew_safe_join(
        repaired, matched_positions, VERSION_KEY, spread_by=POSITION_KEY
    )
    return joined.select(*repaired.columns, (position == col("last")).alias("applied"))
