"""Change data capture into partitioned tables. Each command runs one job.

Secrets come from the environment: S3_ENDPOINT, S3_ACCESS_KEY and S3_SECRET_KEY for an object store,
and POSTGRES_HOST, POSTGRES_PORT, POSTGRES_DB, POSTGRES_USER and POSTGRES_PASSWORD for the source.
"""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rowtide.jobs import capture, ingest, maintenance, source, target
from rowtide.model import CUSTOMER_SCHEMA, MESSAGES_PER_COMMIT, TARGET_TABLE_NAME
from rowtide.operators.intake import BATCH_SIZE
from rowtide.operators.log_health import get_starting_offsets
from rowtide.paths import SharedPath
from rowtide.plans.catalog import all_plans
from rowtide.session import build_session, object_store_settings
from rowtide.sources.database import Database
from rowtide.sources.message_logs import KafkaMessageLog, FileMessageLog, MessageLog
from rowtide.streaming.first_arrivals import (
    ArchiveSink,
    MessageCountSink,
    RedeliveryDedupSink,
)
from rowtide.streaming.runner import CATCH_UP, CONTINUOUS, run
from rowtide.streaming.tombstones import UnpairedDeleteSink
from rowtide.tables.iceberg import IcebergCatalog, catalog_settings
from rowtide.tables.table import Table, TableNotFound
from rowtide.tables.warehouse import Warehouse
from rowtide.workspace import materialize, temporary_scratch

Option = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], None]

_ICEBERG_CATALOG = "iceberg"
_MONITORING_SINKS = {
    "archive": ArchiveSink,
    "counts": MessageCountSink,
    "cleaned": RedeliveryDedupSink,
    "unpaired": UnpairedDeleteSink,
}
_commands: dict[str, tuple[Handler, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands[name] = handler, options
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return flag, {"help": help_text, **kwargs}


_TARGET_OPTIONS = (
    _option("--warehouse", "folder that holds the tables", required=True),
    _option("--table", "qualified name of the target table", default=TARGET_TABLE_NAME),
)
_ICEBERG_OPTION = _option(
    "--iceberg", "the warehouse is an Iceberg catalog", action="store_true"
)
_LOG_OPTIONS = (
    _option("--log-folder", "folder of message files, to use instead of Kafka"),
    _option("--brokers", "Kafka servers (default: KAFKA_BOOTSTRAP_SERVERS)"),
    _option("--group-id", "Kafka consumer group (default: KAFKA_GROUP_ID)"),
)
_CHECKPOINT_OPTION = _option(
    "--checkpoint", "folder for the stream's progress", required=True
)
_STREAM_OPTIONS = (
    *_LOG_OPTIONS,
    _CHECKPOINT_OPTION,
    _option("--topics", "comma-separated topics (default: KAFKA_CDC_TOPICS)"),
    _option("--once", "take what has arrived and stop", action="store_true"),
)
_PREFIX_OPTION = _option("--prefix", "first part of the topic's name", required=True)
_PARTITIONS_OPTION = _option(
    "--partitions",
    "the topic's partitions",
    type=int,
    default=capture.DEFAULT_PARTITIONS,
)
_TOPIC_OPTIONS = (
    _option("--name", "the source table's name", default="customers"),
    _PARTITIONS_OPTION,
)
_KEY = _option("--key", "the source table's key columns", nargs="+", default=["id"])
_JDBC_URL_OPTION = _option("--jdbc-url", "source database (default: from POSTGRES_*)")
_BATCH_SIZE_OPTION = _option(
    "--batch-size", "rows per insert", type=int, default=BATCH_SIZE
)
_LINES_ARG = _option(
    "lines", "new customers, ordered by line_no or id: Parquet or a seeded table"
)
_CHANGES_ARG = _option("changes", "typed row changes, as Parquet")
_MESSAGES_ARG = _option("messages", "stored messages: Parquet or an archive table")


def _read_table_or_parquet(spark: SparkSession, location: str) -> DataFrame:
    try:
        return Table(SharedPath(spark, location)).read()
    except TableNotFound:
        return spark.read.parquet(location, recursiveFileLookup=True)


def _read_customer_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table_or_parquet(spark, args.lines).withColumnRenamed("id", "line_no")


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse | IcebergCatalog:
    if args.iceberg:
        return IcebergCatalog(spark, _ICEBERG_CATALOG)
    return Warehouse(SharedPath(spark, args.warehouse))


def _table(spark: SparkSession, args: Namespace) -> Table:
    return _get_warehouse(spark, args).table(args.table)


def _log(spark: SparkSession, args: Namespace) -> MessageLog:
    if args.log_folder:
        return FileMessageLog(SharedPath(spark, args.log_folder))
    if servers := args.brokers or os.environ.get("KAFKA_BOOTSTRAP_SERVERS"):
        return KafkaMessageLog(
            spark, servers, args.group_id or os.environ.get("KAFKA_GROUP_ID")
        )
    raise SystemExit("give --brokers or --log-folder")


def _create_publisher(spark: SparkSession, args: Namespace) -> capture.ChangePublisher:
    return capture.ChangePublisher(_log(spark, args), args.prefix, args.partitions)


def _parse_topics(args: Namespace) -> list[str]:
    raw_topics = args.topics or os.environ.get("KAFKA_CDC_TOPICS", "")
    return [topic for topic in raw_topics.split(",") if topic]


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    database = Database.postgres(spark, os.environ)
    return replace(database, url=args.jdbc_url or database.url)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@_register_command(
    "seed",
    _option("location", "folder of the table to fill"),
    _option("--count", "number of customers", type=int, default=10_000),
    _option("--seed", "random seed", type=int, default=0),
)
def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed an empty source table with synthetic customers."""
    written_count = source.seed_table(
        SharedPath(spark, args.location), args.count, args.seed, _utc_now()
    )
    print(f"{written_count} rows written")


@_register_command(
    "load",
    _LINES_ARG,
    _option("--quarantine", "folder of the table for refused lines", required=True),
    _option("--first-id", "first id of a failed load that is to be finished", type=int),
    _JDBC_URL_OPTION,
    _BATCH_SIZE_OPTION,
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Insert new customers into the source database."""
    inserted_count = source.load_customers(
        _read_customer_lines(spark, args),
        _get_database(spark, args),
        SharedPath(spark, args.quarantine),
        batch_size=args.batch_size,
        first_id=args.first_id,
    )
    print(f"{inserted_count} rows inserted")


@_register_command(
    "export",
    _LINES_ARG,
    _option("script", "new folder for the script's parts"),
    _BATCH_SIZE_OPTION,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export new customers as a SQL script."""
    output_dir = SharedPath(spark, args.script)
    source.export_script(
        _read_customer_lines(spark, args), output_dir, batch_size=args.batch_size
    )


@_register_command(
    "update",
    _option("location", "folder of the source table"),
    _option("--requests", "queued update requests, as Parquet"),
    _option("--set", "instead of requests: COLUMN=SQL_EXPRESSION", action="append"),
    _option("--where", "SQL condition for --set", default="true"),
    _option(
        "--prefix", "publish the rows that --set affects, to the topic with this prefix"
    ),
    *_TOPIC_OPTIONS,
    *_LOG_OPTIONS,
)
def _update(spark: SparkSession, args: Namespace) -> None:
    """Run queued update requests, or a single update, on a source table."""
    if bool(args.requests) == bool(args.set):
        raise SystemExit("give either --requests or --set")
    if args.requests and args.prefix:
        raise SystemExit("only --set can be published; for requests, use replicate")
    table = Table(SharedPath(spark, args.location))
    if args.requests:
        report = source.run_update_requests(
            table, _read_table_or_parquet(spark, args.requests)
        )
        report.groupBy("failure_reason").agg(count("*"), F.sum("affected_rows")).show()
    else:
        assignments = {
            name: expr(value) for name, value in (s.split("=", 1) for s in args.set)
        }
        if args.prefix:
            lsn = table.commit().number
            captured_table = capture.CapturedTable(
                table, args.name, _create_publisher(spark, args), _utc_now, lsn
            )
            affected_count = captured_table.update(assignments, expr(args.where))
        else:
            affected_count = source.update_rows(
                table, assignments, expr(args.where)
            ).count()
        print(f"{affected_count} rows updated")


@_register_command(
    "snapshot",
    _option(
        "--source", "the rows as Parquet or a table (default: the database's customers)"
    ),
    _JDBC_URL_OPTION,
    _PREFIX_OPTION,
    *_TOPIC_OPTIONS,
    _KEY,
    *_LOG_OPTIONS,
)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of a source table as a snapshot message."""
    if args.source:
        source_df = _read_table_or_parquet(spark, args.source)
    else:
        source_df = materialize(
            _get_database(spark, args).read(args.name, CUSTOMER_SCHEMA)
        )
    _create_publisher(spark, args).publish_snapshot(
        args.name, source_df, args.key, _utc_now()
    )


@_register_command(
    "publish", _CHANGES_ARG, _PREFIX_OPTION, *_TOPIC_OPTIONS, _KEY, *_LOG_OPTIONS
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a source table's row changes, with a tombstone after each delete."""
    _create_publisher(spark, args).publish_changes(
        args.name, _read_table_or_parquet(spark, args.changes), args.key
    )


@_register_command("setup", *_TARGET_OPTIONS, _ICEBERG_OPTION)
def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the target table if it does not exist."""
    target.set_up_target(_get_warehouse(spark, args), args.table)


@_register_command(
    "ingest",
    *_TARGET_OPTIONS,
    _ICEBERG_OPTION,
    *_STREAM_OPTIONS,
    _option("--strict", "fail on an invalid message", action="store_true"),
    _option(
        "--max-messages",
        "most messages per commit",
        type=int,
        default=MESSAGES_PER_COMMIT,
    ),
    _option(
        "--start", "where to start, as the offsets command prints it", type=json.loads
    ),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream change messages into the target table."""
    ingest.ingest(
        _log(spark, args),
        _parse_topics(args),
        _get_warehouse(spark, args),
        SharedPath(spark, args.checkpoint),
        table_name=args.table,
        strict=args.strict,
        schedule=CATCH_UP if args.once else CONTINUOUS,
        max_messages=args.max_messages,
        start=args.start,
    )


@_register_command(
    "offsets",
    _MESSAGES_ARG,
    _option("moment", "ISO time", type=datetime.fromisoformat),
    _option("--topics", "comma-separated topics (default: KAFKA_CDC_TOPICS, or all)"),
)
def _print_offsets(spark: SparkSession, args: Namespace) -> None:
    """Print the starting offsets needed to consume every message sent since a timestamp."""
    print(
        json.dumps(
            get_starting_offsets(
                _read_table_or_parquet(spark, args.messages),
                args.moment,
                _parse_topics(args),
            )
        )
    )


@_register_command(
    "watch",
    _option("sink", "what to keep up to date", choices=list(_MONITORING_SINKS)),
    _option("folder", "folder for the sink's tables"),
    *_STREAM_OPTIONS,
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Archive, count or deduplicate the message stream, or detect deletes without a tombstone."""
    run(
        _log(spark, args).stream(_parse_topics(args)),
        _MONITORING_SINKS[args.sink](SharedPath(spark, args.folder)),
        SharedPath(spark, args.checkpoint),
        CATCH_UP if args.once else CONTINUOUS,
    )


@_register_command(
    "replicate",
    _option("source", "the customers, as Parquet or a table"),
    _option("requests", "queued update requests, as Parquet"),
    _PREFIX_OPTION,
    _PARTITIONS_OPTION,
    *_LOG_OPTIONS,
    *_TARGET_OPTIONS,
    _CHECKPOINT_OPTION,
)
def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline: snapshot, update, publish, ingest and read."""
    target_df = capture.replicate_updates(
        _read_table_or_parquet(spark, args.source),
        _read_table_or_parquet(spark, args.requests),
        _utc_now(),
        _create_publisher(spark, args),
        _get_warehouse(spark, args),
        SharedPath(spark, args.checkpoint),
        args.table,
    )
    target.preview(target_df).show(truncate=False)


@_register_command(
    "read",
    *_TARGET_OPTIONS,
    _ICEBERG_OPTION,
    _option("--ids", "first and last id", type=int, nargs=2, default=[1, 100]),
    _option("--rows", "number of rows to show", type=int, default=20),
)
def _read(spark: SparkSession, args: Namespace) -> None:
    """Show the target table's rows for a range of ids."""
    target_df = target.read_id_range(
        spark, _get_warehouse(spark, args).sql_name(args.table), *args.ids
    )
    target.preview(target_df, args.rows).show(args.rows, truncate=False)


@_register_command("merge", _MESSAGES_ARG, *_TARGET_OPTIONS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply a stored batch of messages in one commit."""
    ingest.merge_messages(
        _table(spark, args), _read_table_or_parquet(spark, args.messages)
    )


@_register_command(
    "backfill",
    _MESSAGES_ARG,
    _option("days", "first and last day", type=date.fromisoformat, nargs=2),
    *_TARGET_OPTIONS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of daily partitions from stored messages."""
    ingest.backfill_days(
        _table(spark, args), _read_table_or_parquet(spark, args.messages), *args.days
    )


@_register_command("repair", _MESSAGES_ARG, *_TARGET_OPTIONS)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Replay the quarantined messages that can be repaired."""
    report = ingest.replay_repaired(
        _table(spark, args), _read_table_or_parquet(spark, args.messages)
    )
    report.groupBy("applied").count().show()


@_register_command(
    "resync",
    _option("source", "a fresh snapshot, as Parquet or a table"),
    *_TARGET_OPTIONS,
)
def _resync(spark: SparkSession, args: Namespace) -> None:
    """Resync the target table to match a snapshot of the source."""
    actions = maintenance.resync(
        _table(spark, args), _read_table_or_parquet(spark, args.source)
    )
    actions.groupBy("action").count().show()


@_register_command("compact", *_TARGET_OPTIONS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact partitions that have small files or pending changes."""
    print(f"{maintenance.compact(_table(spark, args))} partitions compacted")


@_register_command(
    "expire",
    _option("cutoff", "ISO time", type=datetime.fromisoformat),
    *_TARGET_OPTIONS,
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Remove customer versions that were already superseded at the cutoff time."""
    print(
        f"{maintenance.expire_versions(_table(spark, args), args.cutoff)} rows removed"
    )


@_register_command("erase", _CHANGES_ARG, *_TARGET_OPTIONS)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Remove every version of the customers whose last change is a delete."""
    tables = {"target": _table(spark, args)}
    try:
        report = maintenance.erase_deleted(
            _read_table_or_parquet(spark, args.changes), tables
        )
    except maintenance.IncompleteErasureError as error:
        raise SystemExit(f"incomplete: {error}") from error
    report.agg(
        count("*").alias("customers"), F.sum("target_rows_removed").alias("rows")
    ).show()


@_register_command("history", *_TARGET_OPTIONS)
def _show_history(spark: SparkSession, args: Namespace) -> None:
    """List the commits available for time travel and rollback."""
    for commit in _table(spark, args).history():
        print(commit.number, commit.operation)


@_register_command(
    "roll-back", _option("commit", "number of the commit", type=int), *_TARGET_OPTIONS
)
def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back the target table to an earlier commit."""
    _table(spark, args).roll_back(args.commit)


@_register_command(
    "free",
    _option("keep", "number of recent commits to keep", type=int),
    *_TARGET_OPTIONS,
)
def _vacuum(spark: SparkSession, args: Namespace) -> None:
    """Expire old commits and list the directories that can now be deleted."""
    for directory in maintenance.vacuum_table(_table(spark, args), args.keep).left:
        print(directory)


@_register_command(
    "run",
    _option("plan", "one of: %(choices)s", choices=list(all_plans()), metavar="plan"),
    _option("folder", "folder of input tables"),
    _option(
        "--output",
        "new folder for the result as Parquet (default: show its first rows)",
    ),
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a directory of input tables."""
    result = all_plans()[args.plan](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("rowtide", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as KEY=VALUE"
    )
    parser.set_defaults(iceberg=False)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    spark_conf = object_store_settings(os.environ)
    if args.iceberg:
        spark_conf |= catalog_settings(_ICEBERG_CATALOG, args.warehouse)
    spark_conf |= dict(setting.split("=", 1) for setting in args.conf)
    with temporary_scratch():
        args.handler(build_session(f"rowtide {args.command}", spark_conf), args)
