"""Query a versioned table that stores one row per customer and updated_at."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rowtide.functions.times import moment
from rowtide.model import VERSION_KEY
from rowtide.operators.keyed import drop_superseded, latest_per_key
from rowtide.operators.timeline import Timeline, nearest


def current_versions(versions: DataFrame) -> DataFrame:
    """Return each customer's latest version, with ``version_count`` and ``first_updated_at``."""
    version_count = count("*").alias("version_count")
    first_updated_at = F.min("updated_at").alias("first_updated_at")
    return latest_per_key(
        versions, ["id"], ["updated_at"], version_count, first_updated_at
    )


def superseded_versions(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the keys of versions superseded at or before ``cutoff``."""
    candidate_keys = versions.filter(col("updated_at") <= moment(cutoff)).select(
        *VERSION_KEY
    )
    latest_keys = candidate_keys.groupBy("id").agg(
        F.max("updated_at").alias("updated_at")
    )
    return drop_superseded(candidate_keys, latest_keys, VERSION_KEY)


def join_as_of(
    events: DataFrame, versions: DataFrame, *, customer: str, time: str
) -> DataFrame:
    """Join each event to the latest version with updated_at at or before the event time.

    ``customer`` and ``time`` are column names in ``events``. Events and versions are sorted into
    one timeline, which avoids a Cartesian product for customers with many of both.
    """
    has_join_keys = f"`{customer}` IS NOT NULL AND `{time}` IS NOT NULL"
    keyed_events = events.filter(has_join_keys).selectExpr(
        f"`{customer}` AS id",
        f"`{time}` AS updated_at",
        "xxhash64(*) AS tie",
        "struct(*) AS event",
    )
    keyed_versions = versions.selectExpr(
        "id", "updated_at", "struct(* EXCEPT (id)) AS version"
    )
    # Versions have a null tiebreaker, so they sort before events with the same timestamp.
    merged = keyed_events.unionByName(keyed_versions, allowMissingColumns=True)
    timeline = Timeline.of(merged, ["id"], ["updated_at", "tie"])
    enriched_events = timeline.scan(back={"in_force": nearest("version")}).rows.filter(
        "event IS NOT NULL"
    )
    return enriched_events.select("event.*", "in_force.*").unionByName(
        events.filter(f"NOT ({has_join_keys})"), allowMissingColumns=True
    )
