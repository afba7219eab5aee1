"""Reconcile the source table against its dumps and the target table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    to_date,
    when,
)

from rowtide.functions.json_values import coerce_with_default
from rowtide.functions.times import day, to_micros
from rowtide.model import VALUES, VERSION_KEY
from rowtide.operators.changes import select_dml_changes
from rowtide.operators.keyed import (
    DELETED_COLUMN,
    apply_changes,
    broadcast_if_small,
    diff_by_key,
    latest_per_key,
    row_checksum,
)
from rowtide.workspace import materialize

_ACTION = "CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' ELSE 'delete' END"


def flatten_diff(diff: DataFrame) -> DataFrame:
    """Flatten the structs from `diff_by_key` into columns prefixed with ``old_`` and ``new_``."""
    field_names = diff.schema["new_row"].dataType.fieldNames()
    field_exprs = (
        f"{side}_row.`{n}` AS `{side}_{n}`"
        for side in ("old", "new")
        for n in field_names
    )
    return diff.selectExpr("* EXCEPT (old_row, new_row)", *field_exprs)


def as_change_feed(diff: DataFrame) -> DataFrame:
    """Convert `diff_by_key` output to a change feed: key, ``change_type``, old and new values."""
    return flatten_diff(diff.selectExpr("* EXCEPT (op)", f"{_ACTION} AS change_type"))


def latest_dump(dumps: DataFrame) -> tuple[date, DataFrame]:
    """Return the latest dump's date and its deduplicated rows, without ``dump_date``."""
    latest_date = dumps.agg(F.max("dump_date")).first()[0] or date.min
    return (
        latest_date,
        dumps.filter(col("dump_date") == day(latest_date)).drop("dump_date").distinct(),
    )


def find_polling_misses(old: DataFrame, new: DataFrame, since: date) -> DataFrame:
    """Return the changed ids that polling on ``updated_at >= since`` would miss, with reasons."""
    reason = (
        when(col("op") == "d", "deleted")
        .when(isnull("new_row.updated_at"), "null_time")
        .when(to_date("new_row.updated_at") < day(since), "old_time")
    )
    return diff_by_key(old, new, ["id"]).select("id", reason.alias("reason")).dropna()


def normalize_for_target(source: DataFrame) -> DataFrame:
    """Fill nulls with defaults and truncate timestamps to milliseconds, as the target does."""
    coerced_columns = {
        c.name: coerce_with_default(col(c.name), c.dataType) for c in source.schema
    }
    return source.withColumns(coerced_columns)


def resync_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the minimal inserts, updates and deletes that sync the target with the source."""
    actions = diff_by_key(target, normalize_for_target(source), VERSION_KEY).selectExpr(
        *VERSION_KEY, "coalesce(new_row, old_row) AS state", f"{_ACTION} AS action"
    )
    return actions.select("*", "state.*").select(*target.columns, "action")


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the status and target version count of every customer in either table.

    ``status`` is missing (not in the target), orphan (not in the source), stale (no version matches
    the source row), extra_versions (one version matches, but others exist) or equal.
    """
    values = struct(*(name for name in source.columns if name not in VERSION_KEY))
    expected = normalize_for_target(source).select(*VERSION_KEY, values.alias("wanted"))
    actual = target.select(*VERSION_KEY, values.alias("stored"))
    # Join on the full version key to avoid skew from customers with many versions.
    customers = (
        actual.join(expected, list(VERSION_KEY), "full")
        .groupBy("id")
        .agg(
            count("stored").alias("version_count"),
            expr("count(wanted) > 0 AS is_wanted"),
            expr("bool_or(stored <=> wanted) AS is_matched"),
        )
    )
    status = """CASE
        WHEN version_count = 0 THEN 'missing'
        WHEN NOT is_wanted THEN 'orphan'
        WHEN NOT is_matched THEN 'stale'
        WHEN version_count > 1 THEN 'extra_versions'
        ELSE 'equal' END AS status"""
    return customers.selectExpr("id", status, "version_count")


def row_hashes(rows: DataFrame) -> DataFrame:
    """Return each row's ``id`` and ``hash``, computed without a shuffle."""
    return rows.select("id", row_checksum(rows).alias("hash"))


def hashes_after_changes(snapshot: DataFrame, row_changes: DataFrame) -> DataFrame:
    """Return a snapshot's `row_hashes` with changes applied, hashing rows before any shuffle."""
    changes = select_dml_changes(row_changes).selectExpr(
        "id", "after.*", "lsn", f"op = 'd' {DELETED_COLUMN}"
    )
    hashed_changes = changes.select(
        "id", row_checksum(snapshot).alias("hash"), "lsn", DELETED_COLUMN
    )
    latest_changes = latest_per_key(hashed_changes, ["id"], ["lsn"])
    return apply_changes(materialize(row_hashes(snapshot)), latest_changes, ["id"])


def drifted_ranges(
    source: DataFrame, copy: DataFrame, range_bits: Sequence[int] = (12, 4)
) -> DataFrame:
    """Return the aligned id ranges where two tables' `row_hashes` differ, with both row counts.

    Ranges of ``2 ** range_bits[0]`` ids are compared first, and only mismatches are subdivided at
    the next size. Each side is pre-aggregated to a count and checksum per range before the shuffle.
    """
    signed_hashes = source.selectExpr("id", "1 AS side", "hash").union(
        copy.selectExpr("id", "-1", "-hash")
    )
    signed_hashes = materialize(signed_hashes)
    for bits in range_bits:
        signed_hashes = signed_hashes.withColumn(
            "first_id", shiftleft(shiftright("id", bits), bits)
        )
        range_stats = signed_hashes.groupBy("first_id").agg(
            expr("count_if(side > 0) AS source_rows"),
            expr("count_if(side < 0) AS copy_rows"),
            F.sum("hash").alias("imbalance"),
        )
        mismatches = materialize(
            range_stats.filter("imbalance != 0 OR source_rows != copy_rows")
        )
        signed_hashes = signed_hashes.join(
            broadcast_if_small(mismatches.select("first_id")), "first_id", "semi"
        )
    return mismatches.selectExpr(
        "first_id",
        f"first_id + {2 ** range_bits[-1] - 1} AS last_id",
        "source_rows",
        "copy_rows",
    )


def source_checks() -> dict[str, Column]:
    """Return named data quality checks for implausible rows and rows the target would alter."""
    return {
        **{f"null_{name}": isnull(name) for name in VALUES},
        "null_word": expr("'null' IN (name, address)"),
        "sub_millisecond": to_micros(col("updated_at")) % 1000 != 0,
        "updated_before_joining": expr("date(updated_at) < date_of_joining"),
    }


def failed_checks(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return ``id`` and ``check_name`` per failure. A check fails when its condition is true."""
    failed_names = array(*(when(condition, name) for name, condition in checks.items()))
    return rows.select("id", explode(failed_names).alias("check_name")).dropna()


def check_summary(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one summary row per check, including checks with no failures, in a single pass."""
    summaries = (
        struct(
            lit(name).alias("check_name"),
            count_if(condition).alias("failed_rows"),
            F.min(when(condition, col("id"))).alias("first_id"),
            count("*").alias("total_rows"),
        )
        for name, condition in checks.items()
    )
    return rows.agg(array(*summaries).alias("checks")).select(inline("checks"))
