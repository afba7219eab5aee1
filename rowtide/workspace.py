"""Scratch storage and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.paths import SharedPath
from rowtide.session import tuned

_SCRATCH_DIR_NAME = "rowtide-scratch"

_scratch_dirs: list[SharedPath] = []


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> SharedPath:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    scratch_dir = (
        SharedPath(spark, _shared_folder(spark)) / _SCRATCH_DIR_NAME
    ).new_child(prefix)
    _scratch_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete scratch directories created in the block, invalidating their DataFrames."""
    initial_count = len(_scratch_dirs)
    try:
        yield
    finally:
        while len(_scratch_dirs) > initial_count:
            _scratch_dirs.pop().remove()


def is_scratch(location: str) -> bool:
    return f"/{_SCRATCH_DIR_NAME}/" in location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a shared scratch directory as Parquet and read them back.

    This truncates the lineage, gives the optimizer accurate size statistics and enables column
    pruning in later scans.
    """
    spark = rows.sparkSession
    path = str(create_scratch_dir(spark, "rows"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Lost partitions are recomputed from the lineage."""
    # Without this, AQE cannot coalesce small shuffle partitions in a cached plan.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with tuned(rows.sparkSession, conf_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
