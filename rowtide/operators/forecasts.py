"""Forecast change volume and per-customer change probability from historical row changes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    pmod,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from rowtide.functions.times import MICROS_PER_SECOND, floor_div, moment, to_micros
from rowtide.operators.changes import deduplicate_changes
from rowtide.workspace import materialize

WEEK = timedelta(days=7)

_HOURS_PER_WEEK = 168
_PRIOR_GRID = [1.25**power for power in range(-20, 21)]


def forecast_hourly_changes(
    row_changes: DataFrame, start: datetime, weeks: int
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` hourly change counts for the week from ``start``.

    The model is trained on the ``weeks`` before ``start``. It takes the median for each hour of the
    week, which is robust to bulk transactions, and smooths the medians into a weekday level times
    a shared hour-of-day profile. Residuals are added back to the extent that they exceed the
    week-to-week noise.
    """
    offset_micros = to_micros(col("committed_at")) - to_micros(moment(start))
    change_hours = deduplicate_changes(row_changes, "committed_at").select(
        floor_div(offset_micros, 3600 * MICROS_PER_SECOND).alias("hour"),
        lit(1).alias("changes"),
    )
    first_hour = -weeks * _HOURS_PER_WEEK
    hour_spine = row_changes.sparkSession.range(
        first_hour, _HOURS_PER_WEEK, numPartitions=1
    )
    hourly_counts = (
        change_hours.filter(col("hour").between(first_hour, _HOURS_PER_WEEK - 1))
        .unionByName(hour_spine.selectExpr("id AS hour", "0 AS changes"))
        .groupBy("hour")
        .agg(F.sum("changes").alias("changes"))
    )
    hourly_stats = hourly_counts.groupBy(
        pmod("hour", _HOURS_PER_WEEK).alias("slot")
    ).agg(
        F.expr("max(if(hour >= 0, changes, NULL)) AS actual"),
        F.expr("median(if(hour < 0, changes, NULL)) AS typical"),
        F.expr(
            "max(if(hour < 0, changes, NULL)) - min(if(hour < 0, changes, NULL)) AS spread"
        ),
    )

    # Unpartitioned windows are safe here: there are only 168 rows, one per hour of the week.
    def sum_over(expr: str, *partition_by: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy(*map(F.expr, partition_by)))

    profile = zeroifnull(
        try_divide(sum_over("typical", "slot % 24"), sum_over("typical"))
    )
    smoothed = hourly_stats.withColumn(
        "smooth", sum_over("typical", "slot div 24") * profile
    )
    # Sum as decimals so that the result does not depend on row order.
    residual_sum = sum_over("CAST(abs(typical - smooth) AS decimal(24, 6))").cast(
        "double"
    )
    shrinkage = least(
        try_divide(sum_over("spread") / weeks, residual_sum) ** 2, lit(1.0)
    )
    predicted = shrinkage * col("smooth") + (1 - shrinkage) * col("typical")
    hour_start = timestamp_add("HOUR", "slot", moment(start))
    return smoothed.select(
        hour_start.alias("hour_start"), "actual", predicted.alias("predicted")
    )


def _chance(
    change_count: Column, weeks: float, shape: Column | float, rate: Column | float
) -> Column:
    """Return the probability of a change within a week, given ``change_count`` over ``weeks``.

    Uses a gamma-Poisson model: each customer changes at its own constant rate, drawn from a gamma
    prior with the given ``shape`` and ``rate``.
    """
    return 1 - ((rate + weeks) / (rate + weeks + 1)) ** (change_count + shape)


def _fit_prior(customers: DataFrame, weeks: float) -> tuple[float, float]:
    """Grid-search the shape and rate of the gamma prior.

    Minimizes the size-weighted squared error over cohorts with the same past change count.
    """
    cohorts = customers.groupBy("past").agg(
        count("*").alias("size"), avg("hit").alias("share")
    )
    for parameter in ("shape", "rate"):
        cohorts = cohorts.withColumn(parameter, explode(lit(_PRIOR_GRID)))
    residual = _chance(col("past"), weeks, col("shape"), col("rate")) - col("share")
    # Sum as decimals so that the result does not depend on row order.
    error = F.sum((col("size") * residual**2).cast("decimal(28, 12)")).alias("error")
    best = (
        cohorts.groupBy("shape", "rate")
        .agg(error)
        .orderBy("error", "shape", "rate")
        .first()
    )
    return (best["shape"], best["rate"]) if best else (1.0, 1.0)


def predict_change_probabilities(
    snapshot: DataFrame, row_changes: DataFrame, since: datetime, start: datetime
) -> DataFrame:
    """Predict each customer's ``probability`` of changing in the week from ``start``.

    The log begins at ``since``. The model is fitted by predicting the last week before ``start``
    from the preceding weeks. ``earlier_changes`` counts the changes before ``start``. ``changed``
    is the observed outcome, included for evaluation only and never used by the model.
    """
    if start - since <= WEEK:
        raise ValueError("the model needs more than a week of changes to learn from")

    def is_before(cutoff: datetime) -> Column:
        return col("committed_at") < moment(cutoff)

    def is_deleted_as_of(cutoff: datetime) -> Column:
        return max_by(col("op") == "d", when(is_before(cutoff), col("lsn")))

    activity = (
        deduplicate_changes(row_changes, "id", "op", "committed_at")
        .groupBy("id")
        .agg(
            count_if(is_before(start - WEEK)).alias("past"),
            is_deleted_as_of(start - WEEK).alias("was_deleted"),
            count_if(is_before(start)).alias("earlier_changes"),
            is_deleted_as_of(start).alias("is_deleted"),
            bool_or(is_before(start + WEEK) & ~is_before(start)).alias("changed"),
        )
    )
    all_customers = snapshot.select("id").join(activity, "id", "left")
    customers = materialize(all_customers.fillna(0).fillna(False))

    labelled = customers.withColumn("hit", F.expr("int(earlier_changes > past)"))
    weeks = (start - since) / WEEK
    prior = _fit_prior(labelled.filter("NOT was_deleted"), weeks - 1)
    num_reactivated, num_deleted = (
        labelled.filter("was_deleted").agg(F.sum("hit"), count("*")).first()
    )
    reactivation_rate = ((num_reactivated or 0) + 0.5) / (num_deleted + 10)

    probability = when(col("is_deleted"), reactivation_rate).otherwise(
        _chance(col("earlier_changes"), weeks, *prior)
    )
    return customers.select(
        "id", "earlier_changes", "changed", probability.alias("probability")
    )
