"""Kafka, Iceberg, S3 and Postgres connector tests that run without live services.

All hostnames and credentials are dummy values.
"""

from datetime import UTC, datetime
from types import SimpleNamespace

import duckdb
import pytest

from rowtide.model import MESSAGE_SCHEMA, TARGET
from rowtide.paths import SharedPath
from rowtide.session import object_store_settings
from rowtide.sources.message_logs import (
    KafkaMessageLog,
    FileMessageLog,
    from_kafka_records,
    to_kafka_records,
)
from rowtide.tables import iceberg
from rowtide.tables.spec import TableSpec
from rowtide.workspace import create_scratch_dir, temporary_scratch
from tests.support import make_df, messages, collect_tuples


def test_kafka_reader_defaults_to_earliest_and_read_committed(spark):
    options = KafkaMessageLog(spark, "broker.invalid:9092", "writers").reader_options(
        ["a", "b"]
    )
    assert options.items() >= {
        ("kafka.bootstrap.servers", "broker.invalid:9092"),
        ("kafka.group.id", "writers"),
        ("kafka.isolation.level", "read_committed"),
        ("startingOffsets", "earliest"),
        ("subscribe", "a,b"),
    }


def test_kafka_reader_supports_rate_limit_and_starting_offsets(spark):
    kafka_log = KafkaMessageLog(spark, "broker.invalid:9092").limited(
        500, {"a": {"0": 7}}
    )
    options = kafka_log.reader_options(["a"])
    assert (options["maxOffsetsPerTrigger"], options["startingOffsets"]) == (
        "500",
        '{"a": {"0": 7}}',
    )


def test_file_message_log_rejects_store_without_atomic_rename(spark):
    with pytest.raises(ValueError, match="atomic"):
        FileMessageLog(SharedPath(spark, "s3a://bucket.invalid/log"))


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    sent_at = datetime(2024, 3, 10, 2, 30)
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    records_df = make_df(
        spark, [(b"k", b"v", "t", 3, 9, sent_at.replace(tzinfo=UTC), 0)], schema
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_tuples(messages_df) == [(9, "t", 3, b"k", b"v", sent_at, 0)]


def test_messages_convert_to_kafka_records_in_offset_order(spark):
    values = [b"%d" % offset for offset in range(50)]
    records_df = to_kafka_records(messages(spark, values).repartition(4))
    assert collect_tuples(records_df) == [("t", 0, None, value) for value in values]


def test_iceberg_statements_are_valid_spark_sql(spark):
    create_sql = iceberg.create_statement("lake.sales.customers", TARGET)
    for statement in (
        create_sql,
        iceberg.merge_statement("lake.sales.customers", TARGET, "changes"),
    ):
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert "PARTITIONED BY (days(`updated_at`))" in create_sql
    assert "'format-version' = '2'" in create_sql
    assert create_sql.count("NOT NULL") == 5


def test_iceberg_merge_updates_inserts_and_deletes(spark):
    merge_sql = iceberg.merge_statement(
        "t", TableSpec.of("k int, v string", ["k"]), "changes"
    )
    with duckdb.connect() as connection:
        connection.execute("""
            CREATE TABLE t AS FROM (VALUES (1, 'kept'), (2, 'old'), (3, 'gone')) rows(k, v);
            CREATE TABLE changes AS FROM (
                VALUES (2, 'new', false), (3, NULL, true), (4, 'added', false), (5, NULL, true)
            ) rows(k, v, _deleted)""")
        connection.execute(merge_sql.replace("`", '"'))
        rows = connection.sql("FROM t ORDER BY k").fetchall()
    assert rows == [(1, "kept"), (2, "new"), (4, "added")]


def test_object_store_settings_are_read_from_environment():
    assert object_store_settings({}) == {}
    credentials = {"S3_ACCESS_KEY": "a", "S3_SECRET_KEY": "b"}
    assert object_store_settings(
        {"S3_ENDPOINT": "http://store.invalid", **credentials}
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid",
        "spark.hadoop.fs.s3a.access.key": "a",
        "spark.hadoop.fs.s3a.secret.key": "b",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }


def test_temporary_scratch_dir_is_under_checkpoint_dir_and_cleaned_up(spark, folder):
    folder.make_folder()
    with temporary_scratch():
        scratch_dir = create_scratch_dir(spark, "inner")
        scratch_dir.make_folder()
    assert str(scratch_dir).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder.exists() and not scratch_dir.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "rows")
