"""Tests for seeding, loading, exporting, updating and publishing the source."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import date

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr
from rowtide.jobs.capture import ChangePublisher, CapturedTable, ingest_replicas
from rowtide.jobs.chunked_snapshot import ChunkReader, SnapshotMerger
from rowtide.jobs.ingest import ingest
from rowtide.model import (
    CUSTOMER_COLUMNS,
    MESSAGE_SCHEMA,
    SOURCE_SPEC,
    VALUE_COLUMNS_DDL,
)
from rowtide.plans.common import SNAPSHOT_TIME, load_snapshot_and_changes, stored
from rowtide.sources.datasets import load
from rowtide.sources.message_logs import FileMessageLog
from rowtide.streaming.runner import CATCH_UP
from rowtide.tables.spec import TableSpec
from rowtide.tables.table import Table
from rowtide.tables.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    row_multiset,
    customer,
    customers,
    make_df,
    local_path,
    row_changes,
    collect_tuples,
)


def lines(spark, *names):
    rows = [(10 * index, name, None, None, "a\nb") for index, name in enumerate(names)]
    return make_df(spark, rows, f"line_no bigint, {VALUE_COLUMNS_DDL}")


def test_messages_are_partitioned_by_id_and_include_null_fields(spark, awkward, folder):
    snapshot, changes = load_snapshot_and_changes(spark, awkward)
    publisher = ChangePublisher(FileMessageLog(folder), "shop", partitions=3)
    publisher.publish_snapshot("customers", snapshot, ["id"], SNAPSHOT_TIME)
    publisher.publish_changes("customers", changes)
    published_df = spark.read.parquet(str(folder), recursiveFileLookup=True)
    assert published_df.schema == MESSAGE_SCHEMA

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for offset, topic, partition, key, value, *_ in collect_tuples(published_df):
        assert topic == "shop.public.customers"
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
        if value is not None:
            payload = json.loads(value)["payload"]
            for image in filter(None, (payload["before"], payload["after"])):
                assert tuple(image) == CUSTOMER_COLUMNS
                assert key == b'{"payload":{"id":%d}}' % image["id"]
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_publish_does_not_read_existing_messages(spark, folder):
    publisher = ChangePublisher(FileMessageLog(folder), "shop", partitions=1)
    snapshot = customers(spark, customer(1, DAY_1), customer(2, DAY_1))
    publisher.publish_snapshot("customers", snapshot, ["id"], DAY_1)
    original_files = {
        path: path.read_bytes() for path in local_path(folder).rglob("*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"corrupted on purpose")
    publisher.publish_changes("customers", row_changes(spark, (1, "d", 1)))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert sorted(collect_tuples(publisher.log.read().select("msg_offset"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_update_propagates_to_target_and_failed_update_is_noop(spark, folder):
    table = stored(
        customers(spark, customer(1, DAY_1), customer(2, DAY_1, None)), SOURCE_SPEC
    )
    publisher = ChangePublisher(FileMessageLog(folder / "log"), "shop")
    captured = CapturedTable(table, "customers", publisher, clock=lambda: DAY_2)
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        captured.update({"updated_at": col("address")})
    assert table.commit().number == 0 and publisher.log.read().isEmpty()

    assert captured.update({"address": expr("uuid()")}, col("address") != "z") == 1
    ingest_args = (
        publisher.log,
        [],
        Warehouse(folder / "warehouse"),
        folder / "checkpoint",
    )
    target = ingest(*ingest_args, table_name="shop.updated", schedule=CATCH_UP)
    assert collect_tuples(target.read()) == collect_tuples(
        table.read().filter("id = 1")
    )


def test_composite_key_table_replicates_inserts_updates_and_deletes(spark, folder):
    spec = TableSpec.of("shop string, item int, price double", ["shop", "item"])
    table = stored(
        make_df(spark, [("a", 1, 0.1), ("a", 2, None), ("b", 1, 3.0)], spec.schema),
        spec,
    )
    captured = CapturedTable(
        table,
        "prices",
        ChangePublisher(FileMessageLog(folder / "log"), "x"),
        lambda: DAY_1,
    )
    captured.publish_snapshot()
    with pytest.raises(ValueError, match="duplicate key"):
        captured.insert(table.read().limit(1))
    assert captured.insert(make_df(spark, [("b", 2, -0.0)], spec.schema)) == 1
    assert captured.update({"price": col("price") * 3}, col("price") > 0) == 2
    assert captured.delete(col("price") == 9) == 1

    replicas = ingest_replicas(
        captured.capture, {"prices": spec}, folder, folder / "c", op_column="op"
    )
    expected = [("a", 1, 0.1 * 3, "u"), ("a", 2, None, "r"), ("b", 2, -0.0, "c")]
    assert row_multiset(replicas["prices"].read()) == row_multiset(expected)
    assert row_multiset(table.read()) == row_multiset(row[:3] for row in expected)


def test_chunked_snapshot_merges_concurrent_source_changes(spark, folder):
    stale_df = customers(
        spark, *((n, *customer(0, DAY_1, "old")[1:]) for n in (1, 2, 3, 11, 12))
    )
    changes = row_changes(spark, (10, "u", 1, "old"), (11, "u", 2, "new"), (12, "d", 3))
    changes = changes.union(
        row_changes(spark, (13, "c", 20, "new"), (21, "u", 12, "new"))
    )
    watermarks = iter([10, 12, 20, 20])

    def read_and_merge_chunks(ranges, max_lsn):
        reader = ChunkReader(folder)
        merger = SnapshotMerger(folder)
        reader.read(lambda: stale_df, ranges, watermarks.__next__)
        counts = merger.advance(
            reader.chunks.read(), reader.rows.read(), changes, max_lsn
        )
        replica_df = merger.replica.read().select("id", "address", "lsn", "chunk_id")
        return list(counts.values()), sorted(collect_tuples(replica_df))

    expected_partial = [(1, "old", 12, 0), (2, "new", 11, None), (20, "new", 13, None)]
    assert read_and_merge_chunks([(1, 10)], max_lsn=15) == ([1, 2, 0], expected_partial)
    expected_final = sorted(
        [*expected_partial, (11, "old", 20, 1), (12, "new", 21, None)]
    )
    assert read_and_merge_chunks([(1, 10), (11, 19)], max_lsn=30) == (
        [2, 0, 0],
        expected_final,
    )
