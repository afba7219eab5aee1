"""Spark helpers for reading and writing a table's partition directories."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from rowtide.paths import SharedPath
from rowtide.session import tuned
from rowtide.tables.spec import TableSpec


def _listing_settings(
    spark: SparkSession, paths: Sequence[str]
) -> AbstractContextManager:
    """Raise the parallel partition discovery threshold for local and HDFS paths.

    Parallel discovery starts one task per directory, which only helps where listing is slow.
    """
    if paths[0].startswith(("file:", "hdfs:")):
        return tuned(
            spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "4096"
        )
    return nullcontext()


def _empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one built from a Python list."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet directories in ``paths``, or return an empty DataFrame if there are none."""
    if not paths:
        return _empty_df(spark, schema)
    with _listing_settings(spark, paths):
        return spark.read.schema(schema).parquet(*paths)


def list_files(
    spark: SparkSession, paths: Sequence[str], write_column: str
) -> DataFrame:
    """Return one row per data file under ``paths``, without opening the files.

    ``write`` is the ``<write_column>=...`` directory in the file's path, ``folder`` is the file's
    directory relative to it, and ``size`` is the file size in bytes.
    """
    if not paths:
        return _empty_df(
            spark, StructType.fromDDL("write string, folder string, size bigint")
        )
    with _listing_settings(spark, paths):
        files = spark.read.format("binaryFile").load(
            list(paths), recursiveFileLookup=True
        )
    path_pattern = f"/({write_column}=[^/]+)/?(.*)/[^/]+$"
    return files.select(
        regexp_extract("path", path_pattern, 1).alias("write"),
        regexp_extract("path", path_pattern, 2).alias("folder"),
        col("length").alias("size"),
    )


def write(
    df: DataFrame, spec: TableSpec, output_dir: SharedPath, *, rebalance: bool
) -> list[str]:
    """Write ``df`` to ``output_dir`` and return the partition directories created.

    Rebalancing writes a small partition as one file and splits a large one across many tasks. An
    unpartitioned table is written without a shuffle. Each file is sorted by key, so that a filter
    on the key skips most of its Parquet pages.
    """
    partition_columns = {level.name: level.column() for level in spec.partitioning}
    conf_override = nullcontext()
    if partition_columns:
        df = df.withColumns(partition_columns)
    if partition_columns and rebalance:
        df = df.hint("rebalance", *partition_columns)
        # Creating a small file takes longer than writing its data, so stop AQE from coalescing
        # small partitions into a single task.
        conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        conf_override = tuned(df.sparkSession, conf_key, "1k")
    if partition_columns or spec.key:
        df = df.sortWithinPartitions(*partition_columns, *spec.key)
    with conf_override:
        df.write.partitionBy(*partition_columns).parquet(str(output_dir))
    return partition_folders(output_dir, spec)


def partition_folders(output_dir: SharedPath, spec: TableSpec) -> list[str]:
    """Return the partition paths relative to ``output_dir``, or one empty path if unpartitioned."""
    pattern = "/".join(f"{level.name}=*" for level in spec.partitioning)
    return output_dir.glob(pattern) if pattern else [""]
