"""Helpers shared by multiple plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.target import set_up_target
from rowtide.model import POSITION_KEY, TARGET
from rowtide.paths import SharedPath
from rowtide.sources.datasets import load
from rowtide.sources.message_logs import StoredMessages
from rowtide.streaming.replay import Replay
from rowtide.tables.spec import TableSpec
from rowtide.tables.table import Table
from rowtide.tables.warehouse import Warehouse
from rowtide.workspace import create_scratch_dir

# When the source_customers snapshot was taken and the row_changes log starts.
SNAPSHOT_TIME = datetime(2024, 3, 1)


def create_scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    return Table.create(create_scratch_dir(spark, "table"), spec)


def stored(df: DataFrame, spec: TableSpec) -> Table:
    """Create a scratch table and write ``df`` as commit 0."""
    table = create_scratch_table(df.sparkSession, spec)
    table.append(df)
    return table


def write_and_read_back(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Write ``df`` to a scratch table and read it back."""
    return stored(df, TableSpec(df.schema, key_columns)).read()


def create_populated_target(spark: SparkSession, data_dir: str) -> Table:
    """Create a day-partitioned target table populated with lake_customers."""
    return stored(load(spark, data_dir, "lake_customers"), TARGET)


def create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose target table is populated with lake_customers."""
    warehouse = Warehouse(create_scratch_dir(spark, "warehouse"))
    set_up_target(warehouse).append(load(spark, data_dir, "lake_customers"))
    return warehouse


def load_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "source_customers"), load(
        spark, data_dir, "row_changes"
    )


def stored_messages(spark: SparkSession, data_dir: str) -> StoredMessages:
    """Return change_messages as a backlog to ingest."""
    return StoredMessages(SharedPath(spark, f"{data_dir}/change_messages.parquet"))


def replayed_messages(
    spark: SparkSession, data_dir: str, order_by: Sequence[str] = POSITION_KEY
) -> Replay:
    """Replay change_messages as a stream, in log order by default."""
    return Replay.in_order(load(spark, data_dir, "change_messages"), order_by)
