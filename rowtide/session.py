"""Spark session creation and configuration."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # One micro-batch compiles more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile methods above this size, which wide tables can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = "spark.rowtide.rowsPerTask"
REPARTITION_ROWS = "spark.rowtide.spreadRows"
BROADCAST_BYTES = "spark.rowtide.broadcastBytes"

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    app_name: str = "rowtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def object_store_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build S3A settings from S3_ENDPOINT, S3_ACCESS_KEY and S3_SECRET_KEY."""
    options = {
        "access.key": environment.get("S3_ACCESS_KEY"),
        "secret.key": environment.get("S3_SECRET_KEY"),
    }
    if endpoint := environment.get("S3_ENDPOINT"):
        options["endpoint"] = endpoint
        options["path.style.access"] = "true"
        options["connection.ssl.enabled"] = (
            "false" if endpoint.startswith("http://") else "true"
        )
    return {
        f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items() if value
    }


def split_count(spark: SparkSession) -> int:
    """Return the salt bucket count for a hot key: a few per shuffle task, within fixed bounds."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(4 * shuffle_partitions, 4 * spark.sparkContext.defaultParallelism, 64), 8192
    )


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is low enough to skip skew handling, even for a single key."""
    return row_count <= int(spark.conf.get(ROWS_PER_TASK, "25000"))


def repartition_if_small(
    df: DataFrame, row_count: int, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition across all cores if ``df`` is small enough to be scanned by one or two tasks."""
    spark = df.sparkSession
    if row_count < int(spark.conf.get(REPARTITION_ROWS, "1000000")):
        return df.repartition(spark.sparkContext.defaultParallelism, *partition_columns)
    return df


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


@contextmanager
def tuned(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a performance setting. The last thread to exit restores the original."""
    setting_key = (spark, setting)
    with _lock:
        if not _setting_ref_counts[setting_key]:
            _original_settings[setting_key] = spark.conf.get(setting, None)
        _setting_ref_counts[setting_key] += 1
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _lock:
            _setting_ref_counts[setting_key] -= 1
            if not _setting_ref_counts[setting_key]:
                del _setting_ref_counts[setting_key]
                original = _original_settings.pop(setting_key)
                if original is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original)


def cap_byte_setting(
    spark: SparkSession, setting: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size setting at ``max_bytes``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return tuned(spark, setting, str(min(current_bytes, max_bytes)))
