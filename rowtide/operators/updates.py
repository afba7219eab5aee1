"""Apply queued UPDATE statements in one batch, with the same result as sequential execution.

A request has a ``request_id`` (its queue position), a range from ``id_from`` to ``id_to``, a
``set_columns`` list, and a ``new_<column>`` for each customer value column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from rowtide.model import MAX_NAME_LENGTH, VALUES
from rowtide.operators import ranges
from rowtide.operators.timeline import Timeline, highest, nearest


def failure_reason() -> Column:
    """Return why the source rejects a request, or null if the request is valid.

    The reason is no_columns, unknown_column or name_too_long.
    """
    set_columns = col("set_columns")
    is_too_long = array_contains(set_columns, "name") & (
        length("new_name") > MAX_NAME_LENGTH
    )
    return (
        when(isnull(set_columns) | (size(set_columns) == 0), "no_columns")
        .when(size(array_except(set_columns, lit(list(VALUES)))) > 0, "unknown_column")
        .when(is_too_long, "name_too_long")
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(isnull(failure_reason()))


def _assignments(requests: DataFrame) -> DataFrame:
    """Split valid requests into id blocks. Values are ``(request_id, value)``, or null if unset."""
    assignment_exprs = (
        f"if(array_contains(set_columns, '{name}'), struct(request_id, new_{name} AS value), NULL)"
        f" AS {name}"
        for name in VALUES
    )
    valid_requests = _filter_valid_requests(requests).selectExpr(
        "request_id", "issued_at", "id_from", "id_to", *assignment_exprs
    )
    return ranges.split_ranges_into_blocks(valid_requests)


def filter_to_request_range(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the source to the overall id range of valid requests, allowing predicate pushdown."""
    min_id_expr = F.min(coalesce("id_from", lit(-(2**63))))
    max_id_expr = F.max(coalesce("id_to", lit(2**63 - 1)))
    min_id, max_id = (
        _filter_valid_requests(requests).agg(min_id_expr, max_id_expr).first()
    )
    return source.filter(col("id").between(lit(min_id), lit(max_id)))


def apply_requests(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows matched by valid requests, updated with last-write-wins per column.

    Requests are aggregated per block before the join, so many requests on the same rows, or on
    the whole table, cost no more than one.
    """
    latest_assignments = [F.max(name).alias(name) for name in VALUES]
    block_updates = (
        _assignments(requests).groupBy(*ranges.BLOCK_COLUMNS).agg(*latest_assignments)
    )
    id_updates = (
        ranges.expand_blocks_to_ids(block_updates, source)
        .groupBy("id")
        .agg(*latest_assignments)
    )
    matched = source.join(id_updates.select("id", struct(*VALUES).alias("new")), "id")
    return matched.selectExpr(
        "id",
        *(
            f"if(new.{name} IS NULL, {name}, new.{name}.value) AS {name}"
            for name in VALUES
        ),
    )


def affected_rows(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's `failure_reason` and matched row count (0 if it fails)."""
    match_counts = ranges.count_ids(
        _filter_valid_requests(requests), source, "request_id"
    )
    return requests.join(match_counts, "request_id", "left").select(
        "request_id",
        failure_reason().alias("failure_reason"),
        expr("coalesce(id_count, 0) AS affected_rows"),
    )


def requests_to_row_changes(source: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the row changes the source would log: one update per request and matched row.

    ``request_id`` is used as both ``lsn`` and ``tx_id``, and ``new_row`` is the full after image.
    """
    assignments = ranges.expand_blocks_to_ids(_assignments(requests), source)
    initial_states = source.selectExpr(
        "id",
        *(
            f"struct(bigint(NULL) AS request_id, {name} AS value) AS {name}"
            for name in VALUES
        ),
    )
    events = assignments.unionByName(initial_states, allowMissingColumns=True)
    previous_values = {f"old_{name}": nearest(name) for name in VALUES}
    timeline = Timeline.of(events, ["id"], ["request_id"])
    changes = timeline.scan(
        back={**previous_values, "has_row": highest("request_id IS NULL")}
    ).rows
    old_fields = ", ".join(f"old_{name}.value AS {name}" for name in VALUES)
    new_fields = ", ".join(
        f"coalesce({name}, old_{name}).value AS {name}" for name in VALUES
    )
    return changes.filter("has_row").selectExpr(
        "request_id AS lsn",
        "request_id AS tx_id",
        "issued_at AS committed_at",
        "'u' AS op",
        "id",
        f"struct({old_fields}) AS old_row",
        f"struct({new_fields}) AS new_row",
    )
