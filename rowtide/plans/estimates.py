"""Approximations and forecasts. These have no exact SQL equivalent, so tests check accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import forecasts, sketches
from rowtide.plans.common import (
    SNAPSHOT_TIME,
    write_and_read_back,
    load_snapshot_and_changes,
)
from rowtide.sources.datasets import load, load_messages
from rowtide.workspace import create_scratch_dir

_TRAINING_WEEKS = 3
_FORECAST_START = SNAPSHOT_TIME + _TRAINING_WEEKS * forecasts.WEEK


def approx_changed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed customers per day and rolling week from stored daily sketches."""
    changes = load(spark, data_dir, "row_changes")
    daily_sketches = write_and_read_back(
        sketches.daily_id_sketches(changes), ["commit_day"]
    )
    return sketches.distinct_ids_by_day(daily_sketches, days=7).withColumnRenamed(
        "ids_period", "ids_week"
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from source commit to message, per topic and day."""
    return sketches.capture_lag(load_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer ids in each partition of the message log."""
    return sketches.hot_ids(load_messages(spark, data_dir))


def approx_partition_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate day partitions for each deleted customer from stored daily id fingerprints."""
    path = str(create_scratch_dir(spark, "fingerprints"))
    fingerprints = sketches.daily_fingerprints(load(spark, data_dir, "lake_customers"))
    fingerprints.write.options(**sketches.DELTA_ENCODING).parquet(path)
    deletes = load(spark, data_dir, "row_changes").filter("op = 'd'")
    return sketches.candidate_days(
        spark.read.schema(fingerprints.schema).parquet(path), deletes
    )


def approx_snapshot_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source ids into 32 ranges of roughly equal size for a parallel snapshot."""
    return sketches.balanced_id_ranges(load(spark, data_dir, "source_customers"), 32)


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly change counts for the log's fourth week from the first three."""
    changes = load(spark, data_dir, "row_changes")
    return forecasts.forecast_hourly_changes(changes, _FORECAST_START, _TRAINING_WEEKS)


def predict_changing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's change probability in the log's fourth week from the first three."""
    snapshot, changes = load_snapshot_and_changes(spark, data_dir)
    return forecasts.predict_change_probabilities(
        snapshot, changes, SNAPSHOT_TIME, _FORECAST_START
    )
