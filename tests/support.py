"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.model import CUSTOMER_SCHEMA, MESSAGE_SCHEMA, ROW_CHANGE_SCHEMA
from rowtide.paths import SharedPath
from rowtide.session import BROADCAST_BYTES, ROWS_PER_TASK, REPARTITION_ROWS, tuned
from rowtide.streaming.replay import Replay
from rowtide.tables.table import Table

EPOCH = datetime(1970, 1, 1)
JOIN_DATE = date(2020, 1, 1)
DAY_1, DAY_2, DAY_3 = (datetime(2024, 1, day) for day in (1, 2, 3))


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths that split hot keys and avoid broadcasts."""
    with ExitStack() as stack:
        for setting in (ROWS_PER_TASK, REPARTITION_ROWS, BROADCAST_BYTES):
            stack.enter_context(tuned(spark, setting, "0"))
        yield


class InjectedFailure(RuntimeError):
    """An error raised deliberately by a test."""


class CrashBeforeCommitTable(Table):
    """A table that simulates a crash after writing data files but before committing them."""

    def _publish(self, *args, **kwargs) -> None:
        raise InjectedFailure


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(data: DataFrame | pa.Table | Iterable[tuple]) -> Counter[str]:
    """Count rows by repr, ignoring order. With repr, NaN equals NaN and -0.0 differs from 0.0."""
    return Counter(
        map(
            repr,
            collect_tuples(data) if isinstance(data, (DataFrame, pa.Table)) else data,
        )
    )


def run_sql(dataset_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def local_path(path: SharedPath | str) -> Path:
    return Path(str(path).removeprefix("file:"))


def micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def customer(
    customer_id: int, updated_at: datetime | None, address: str | None = "a"
) -> tuple:
    return customer_id, f"name {customer_id}", JOIN_DATE, updated_at, address


def customers(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, CUSTOMER_SCHEMA)


def image(row: Sequence) -> dict:
    customer_id, name, join_date, updated_at, address = row
    return {
        "id": customer_id,
        "name": name,
        "date_of_joining": join_date and (join_date - EPOCH.date()).days,
        "updated_at": updated_at and micros(updated_at),
        "address": address,
    }


def make_envelope(op: str, row: Sequence, **extra_fields: object) -> bytes:
    image_key = "before" if op == "d" else "after"
    payload = {
        "before": None,
        "after": None,
        "op": op,
        image_key: {**image(row), **extra_fields},
    }
    return json.dumps({"payload": payload}).encode()


def messages(
    spark: SparkSession,
    values: Iterable[bytes | None],
    first_offset: int = 0,
    topic: str = "t",
) -> DataFrame:
    """Build a DataFrame of messages with consecutive offsets in a single topic partition."""
    offset_values = enumerate(values, first_offset)
    return make_df(
        spark,
        [(offset, topic, 0, None, value, DAY_1, 0) for offset, value in offset_values],
        MESSAGE_SCHEMA,
    )


def make_change(
    lsn: int, op: str, customer_id: int, new=None, at=DAY_1, old=None, tx=0
) -> tuple:
    """Build a row change. ``new`` and ``old`` take the four non-key values or just an address."""
    new, old = (
        customer(0, DAY_1, v)[1:] if isinstance(v, str) else v for v in (new, old)
    )
    return lsn, tx, at, op, customer_id, None, old, new


def row_changes(spark: SparkSession, *changes: tuple) -> DataFrame:
    """Build a DataFrame of row changes from tuples of `make_change` arguments."""
    return make_df(spark, [make_change(*args) for args in changes], ROW_CHANGE_SCHEMA)


def make_replay(batches: Iterable[DataFrame]) -> Replay:
    batch_dfs = (
        df.withColumn("piece", lit(batch_id)) for batch_id, df in enumerate(batches)
    )
    return Replay(reduce(DataFrame.union, batch_dfs), col("piece"))
