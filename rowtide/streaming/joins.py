"""A materialized join, updated incrementally when either side changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rowtide.operators.changes import snapshot_to_states, select_dml_changes
from rowtide.operators.keyed import skew_safe_join, latest_per_key
from rowtide.paths import SharedPath
from rowtide.streaming.memory import KeyedStateStore
from rowtide.streaming.runner import Sink
from rowtide.tables.commits import Batch
from rowtide.tables.spec import TableSpec, by_range
from rowtide.tables.table import Table
from rowtide.workspace import cached

_ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_totalprice")


class OrdersWithCustomersSink(Sink):
    """Maintains a table of streamed orders enriched with the customer's current name and address.

    Customer state is seeded from ``snapshot_df`` and updated from the ``row_changes`` stream. New
    orders look up their customer in the state store. The output is range-partitioned by customer;
    a batch reads only the ranges where a customer's name, address or existence actually changed.
    """

    is_stateful = True

    def __init__(
        self, output_dir: SharedPath, snapshot_df: DataFrame, row_changes: DataFrame
    ):
        self.row_changes = row_changes
        state_schema = (
            "id bigint, lsn bigint, after struct<name string, address string>"
        )
        self.memory = KeyedStateStore(
            output_dir / "customers", state_schema, ["id"], ["lsn"]
        )
        self.memory.seed(
            snapshot_to_states(snapshot_df.select("id", "name", "address"))
        )
        # Key columns cannot be null, so orders with a null customer key use filed_under = 0.
        joined_schema = """filed_under bigint, o_orderkey bigint, o_custkey bigint, o_totalprice double,
            has_customer boolean, name string, address string"""
        spec = TableSpec.of(
            joined_schema, ["filed_under", "o_orderkey"], [by_range("filed_under", 20)]
        )
        self.table = Table.create(output_dir / "joined", spec)

    def joined(self) -> DataFrame:
        return self.table.read().drop("filed_under")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        after_image_sql = (
            "if(op = 'd', NULL, struct(after.name, after.address)) AS after"
        )
        changes_df = select_dml_changes(self.row_changes).selectExpr(
            "id", "lsn", after_image_sql
        )
        orders_df = stream_df.selectExpr(*_ORDER_COLUMNS, "o_custkey AS id")
        return self.memory.recall(
            orders_df.unionByName(changes_df, allowMissingColumns=True)
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_df, stored_df = self.memory.split(batch_df)
        changes_df = batch_df.filter("lsn IS NOT NULL").selectExpr(
            *stored_df.columns, "true AS is_new"
        )
        before_image = F.max(when(~col("is_new"), col("after"))).alias("before")
        states_df = changes_df.unionByName(stored_df.withColumn("is_new", lit(False)))
        with cached(
            latest_per_key(states_df, ["id"], ["lsn"], before_image)
        ) as customers_df:
            changed_keys_df = customers_df.filter("NOT before <=> after").selectExpr(
                "id AS filed_under"
            )
            stale_orders_df = self.table.lookup(changed_keys_df).select(*_ORDER_COLUMNS)
            orders_df = (
                batch_df.filter("o_orderkey IS NOT NULL")
                .select(*_ORDER_COLUMNS)
                .union(stale_orders_df)
            )
            orders_df = orders_df.dropDuplicates(["o_orderkey"]).withColumn(
                "id", col("o_custkey")
            )
            joined_df = skew_safe_join(
                orders_df,
                customers_df.select("id", "after"),
                ["id"],
                spread_by=["o_orderkey"],
            )
            customer_exprs = (
                "coalesce(id, 0) AS filed_under",
                "after IS NOT NULL AS has_customer",
                "after.*",
            )
            self.table.upsert(
                joined_df.selectExpr(*_ORDER_COLUMNS, *customer_exprs), batch
            )
            self.memory.remember(customers_df.filter("is_new"))
