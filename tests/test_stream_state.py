"""Tests for stateful streams: crashes between commits, duplicate delivery and per-batch cost."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
)

from rowtide.jobs.target import get_or_create_quarantine
from rowtide.model import POSITION_KEY, ROW_CHANGE_SCHEMA
from rowtide.plans import change_streams, message_streams
from rowtide.plans.common import load_snapshot_and_changes
from rowtide.session import tuned
from rowtide.sources.datasets import load
from rowtide.sources.files import file_stream
from rowtide.sources.message_logs import FileMessageLog
from rowtide.streaming import first_arrivals, states
from rowtide.streaming.joins import OrdersWithCustomersSink
from rowtide.streaming.runner import Schedule, Sink, run, start
from rowtide.streaming.tombstones import UnpairedDeleteSink
from rowtide.streaming.whole_transactions import AtomicTransactionSink
from rowtide.tables.table import Table
from tests.support import (
    DAY_1,
    InjectedFailure,
    row_multiset,
    customer,
    customers,
    make_df,
    image,
    messages,
    make_replay,
    row_changes,
    run_sql,
    collect_tuples,
)

RETRY_SCHEDULE = Schedule(restarts=9)


def patch_crash_after_commit(monkeypatch) -> None:
    original_publish = Table._publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InjectedFailure

    monkeypatch.setattr(Table, "_publish", publish_and_crash)


def apply_with_crashes(sink, batches, monkeypatch) -> None:
    """Stream the batches into the sink, forcing a crash and restart after every commit."""
    patch_crash_after_commit(monkeypatch)
    make_replay(batches).feed(sink, RETRY_SCHEDULE.restarts)


def make_unordered_batches(df, column: str) -> list:
    """Return two unordered batches, where the second redelivers part of the first."""
    bucket = pmod(F.hash(column), 5)
    return [df.filter(bucket <= 2), df.filter(bucket >= 2)]


def make_ordered_batches(df, *order_by: str) -> list:
    """Return two ordered batches, where the second redelivers rows from throughout the first."""
    midpoint = (
        df.orderBy(*order_by).offset(df.count() // 2).select(struct(*order_by)).limit(1)
    )
    in_first_half = struct(*order_by) < midpoint.scalar()
    return [
        df.filter(in_first_half),
        df.filter(~in_first_half | (F.hash(*order_by) % 3 == 0)),
    ]


def test_archive_stores_each_message_exactly_once_and_unchanged(
    spark, awkward, folder, monkeypatch
):
    sink = first_arrivals.ArchiveSink(folder)
    log = load(spark, awkward, "change_messages")
    apply_with_crashes(sink, make_unordered_batches(log, "msg_offset"), monkeypatch)
    assert row_multiset(sink.archive.read()) == row_multiset(log.distinct())


def test_message_counts_handle_out_of_order_batches(
    spark, awkward, folder, monkeypatch
):
    sink = first_arrivals.MessageCountSink(folder)
    log = load(spark, awkward, "change_messages")
    apply_with_crashes(sink, make_unordered_batches(log, "msg_offset"), monkeypatch)
    expected = run_sql(awkward, message_streams.STREAM_CHANGE_COUNTS_SQL)
    assert row_multiset(sink.counts.read()) == row_multiset(expected)


def test_unpaired_deletes_handle_out_of_order_batches(
    spark, awkward, folder, monkeypatch
):
    sink = UnpairedDeleteSink(folder)
    log = load(spark, awkward, "change_messages")
    apply_with_crashes(sink, make_unordered_batches(log, "msg_offset"), monkeypatch)
    expected = run_sql(awkward, message_streams.STREAM_UNPAIRED_DELETES_SQL)
    assert row_multiset(sink.unpaired()) == row_multiset(expected)


def test_sessions_handle_out_of_order_batches(spark, awkward, folder, monkeypatch):
    sink = first_arrivals.SessionSink(folder)
    changes = load(spark, awkward, "row_changes")
    apply_with_crashes(sink, make_unordered_batches(changes, "lsn"), monkeypatch)
    expected = run_sql(awkward, change_streams.STREAM_EDIT_SESSIONS_SQL)
    assert row_multiset(sink.sessions.read()) == row_multiset(expected)


def test_dedup_drops_redeliveries_and_preserves_other_messages(
    spark, awkward, folder, monkeypatch
):
    sink = first_arrivals.RedeliveryDedupSink(folder)
    log = load(spark, awkward, "change_messages")
    apply_with_crashes(sink, make_ordered_batches(log, *POSITION_KEY), monkeypatch)
    expected_sql = f"""SELECT DISTINCT * FROM change_messages
        SEMI JOIN ({message_streams.STREAM_DROP_REDELIVERIES_SQL}) USING ({", ".join(POSITION_KEY)})"""
    assert row_multiset(sink.cleaned.read()) == row_multiset(
        run_sql(awkward, expected_sql)
    )


@pytest.mark.parametrize(
    ("make_sink", "table", "sql"),
    [
        (
            states.ChangelogSink,
            "changelog",
            change_streams.STREAM_RETRACT_CHANGELOG_SQL,
        ),
        (states.CohortSink, "summary", change_streams.STREAM_COHORT_COUNTS_SQL),
        (
            states.AddressHistorySink,
            "periods",
            change_streams.STREAM_ADDRESS_HISTORY_SQL,
        ),
    ],
    ids=["changelog", "cohorts", "addresses"],
)
def test_state_ignores_duplicates_and_survives_restart(
    spark, awkward, folder, monkeypatch, make_sink, table, sql
):
    snapshot, changes = load_snapshot_and_changes(spark, awkward)
    apply_with_crashes(
        make_sink(folder, snapshot), make_ordered_batches(changes, "lsn"), monkeypatch
    )
    restarted_sink = make_sink(folder, snapshot)
    assert row_multiset(getattr(restarted_sink, table).read()) == row_multiset(
        run_sql(awkward, sql)
    )


@pytest.mark.parametrize("make_sink", [states.CohortSink, states.AddressHistorySink])
def test_rows_read_per_batch_do_not_grow_with_state_size(spark, folder, make_sink):
    def measure_batch(state_size: int) -> tuple[int, int, int]:
        snapshot = customers(
            spark, *(customer(customer_id, DAY_1) for customer_id in range(state_size))
        )
        ids = (0, state_size // 2, state_size - 1)
        batches = [[(lsn + n, "u", n, f"at {lsn}") for n in ids] for lsn in (0, 10**6)]
        replay = make_replay(row_changes(spark, *changes) for changes in batches)
        sink = make_sink(folder / str(state_size), snapshot)
        query = start(replay.stream, sink, replay.checkpoint, replay.schedule())
        query.processAllAvailable()
        query.stop()
        second_batch = next(
            progress for progress in query.recentProgress if progress.batchId == 1
        )
        (state_metrics,) = second_batch.stateOperators
        return (
            second_batch.numInputRows,
            state_metrics.numRowsUpdated,
            state_metrics.numRowsTotal,
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.delattr(Table, "lookup")
        assert (measure_batch(300), measure_batch(3000)) == ((9, 3, 300), (9, 3, 3000))


def test_session_batch_prunes_earlier_partitions(spark, folder):
    def make_change(days: int, minutes: int) -> tuple:
        return (
            days * 9999 + minutes,
            "u",
            1,
            None,
            DAY_1 + timedelta(days, minutes=minutes),
        )

    sink = first_arrivals.SessionSink(folder)
    make_replay(
        [row_changes(spark, *(make_change(days, -10) for days in range(30)))]
    ).feed(sink)
    candidate_sessions = sink.in_reach(row_changes(spark, make_change(29, 20)))
    assert (candidate_sessions.count(), len(candidate_sessions.inputFiles())) == (1, 1)


def test_transaction_commits_atomically_in_batch_that_completes_it(
    spark, folder, monkeypatch
):
    def make_change_event(tx_id, lsn, op, customer_id, address="a"):
        image_field = "before" if op == "d" else "after"
        payload = {"op": op, image_field: image(customer(customer_id, DAY_1, address))}
        return json.dumps(
            {"payload": {**payload, "source": {"txId": tx_id, "lsn": lsn}}}
        ).encode()

    def make_end(tx_id, count):
        return json.dumps(
            {"payload": {"status": "END", "txId": tx_id, "event_count": count}}
        ).encode()

    log = FileMessageLog(folder / "log")
    marker_log = FileMessageLog(folder / "marks")
    table = Table.create(folder / "table", AtomicTransactionSink.SPEC)

    def run_batch(offset, changes, end_markers):
        log.publish(messages(spark, changes, offset))
        marker_log.publish(messages(spark, end_markers, offset, topic="marks"))
        sink = AtomicTransactionSink(
            table, get_or_create_quarantine(table), marker_log.stream()
        )
        run(log.stream(), sink, folder / "checkpoint", RETRY_SCHEDULE)
        return sorted(collect_tuples(table.read().select("id", "tx_id"))), sorted(
            collect_tuples(sink.held())
        )

    partial_tx = make_change_event(1, 10, "c", 1)
    first_batch = [
        partial_tx,
        partial_tx,
        make_change_event(2, 20, "d", 2),
        make_change_event(3, 30, "c", 3),
        make_change_event(0, 1, "r", 4),
    ]
    assert run_batch(0, first_batch, [make_end(1, 2), make_end(2, 1)]) == (
        [(4, 0)],
        [(1, 1, 2), (3, 1, None)],
    )
    patch_crash_after_commit(monkeypatch)
    second_batch = [
        make_change_event(1, 11, "c", 2),
        make_change_event(None, 40, "c", 5),
    ]
    assert run_batch(10, second_batch, []) == ([(1, 1), (4, 0)], [(3, 1, None)])
    quarantined_df = (
        get_or_create_quarantine(table).read().select("msg_offset", "reason")
    )
    assert collect_tuples(quarantined_df) == [(11, "no_transaction")]


def test_join_reflects_changes_on_both_sides_across_restarts(
    spark, folder, monkeypatch
):
    orders_schema = "o_orderkey bigint, o_custkey bigint, o_totalprice double"
    snapshot = customers(spark, customer(0, DAY_1, "zero"), customer(1, DAY_1, "old"))
    patch_crash_after_commit(monkeypatch)

    def run_batch(orders, changes):
        streams = []
        for name, df in ("orders", make_df(spark, orders, orders_schema)), (
            "changes",
            changes,
        ):
            df.write.parquet(str(folder / name), mode="append")
            streams.append(file_stream(folder / name, df.schema))
        sink = OrdersWithCustomersSink(folder, snapshot, streams[1])
        run(streams[0], sink, folder / "checkpoint", RETRY_SCHEDULE)
        return [row[-1] for row in sorted(collect_tuples(sink.joined()))]

    orders = [(1, 1, 5.0), (2, 2, 5.0), (3, None, 5.0), (4, 0, 5.0)]
    assert run_batch(orders, make_df(spark, [], ROW_CHANGE_SCHEMA)) == [
        "old",
        None,
        None,
        "zero",
    ]
    changes = row_changes(spark, (1, "d", 1), (2, "c", 2, "new"), (3, "u", 0, "moved"))
    assert run_batch([(5, 2, 5.0)], changes) == [None, "new", None, "moved", "new"]


def test_large_single_file_batch_is_cached_in_bounded_partitions(spark):
    class PartitionSizeSink(Sink):
        def apply(self, df, batch):
            sizes_df = df.groupBy(spark_partition_id()).agg(F.sum(length("noise")))
            partition_sizes.extend(size for _, size in sizes_df.collect())

    partition_sizes = []
    noise = concat(*(sha2(concat_ws("/", "id", lit(n)), 512) for n in range(8)))
    input_df = spark.range(48 * 2**10, numPartitions=1).select(noise.alias("noise"))
    with tuned(spark, "spark.sql.files.minPartitionNum", "1"):
        make_replay([input_df]).feed(PartitionSizeSink())
    assert sum(partition_sizes) == 48 * 2**20
    assert max(partition_sizes) < 24 * 2**20


def test_deduplicated_messages_are_appended_without_recaching(
    spark, folder, monkeypatch
):
    def make_update(lsn):
        payload = {"op": "u", "after": {"id": 1}, "source": {"lsn": lsn}}
        return json.dumps({"payload": payload}).encode()

    def record_and_append(df, batch):
        cached_flags.append(df.is_cached)
        Table.append(sink.cleaned, df, batch)

    sink = first_arrivals.RedeliveryDedupSink(folder)
    cached_flags = []
    monkeypatch.setattr(sink.cleaned, "append", record_and_append)
    batches = messages(spark, map(make_update, (7, 7, 8))), messages(
        spark, map(make_update, (8, 9, 7)), 3
    )
    make_replay(batches).feed(sink)
    assert sorted(collect_tuples(sink.cleaned.read().select("msg_offset"))) == [
        (0,),
        (2,),
        (4,),
    ]
    assert cached_flags == [False, False]


def test_only_pending_changes_are_buffered_and_completed_transactions_stay_complete(
    spark, folder
):
    def make_insert(tx_id, customer_id):
        payload = {"op": "c", "after": image(customer(customer_id, DAY_1))}
        return json.dumps(
            {"payload": {**payload, "source": {"txId": tx_id, "lsn": customer_id}}}
        ).encode()

    tx_markers = [
        rb'{"payload": {"status": "\u0045ND", "txId": 1, "event_count": 2}}',
        b'{"payload": {"status": "BEGIN", "txId": 2, "event_count": 1, "next": "END"}}',
        b'{"payload": {"status": "END", "txId": 2, "event_count": 2}}',
    ]
    table = Table.create(folder / "table", AtomicTransactionSink.SPEC)
    marker_replay = make_replay([messages(spark, tx_markers, topic="marks")])
    sink = AtomicTransactionSink(
        table, get_or_create_quarantine(table), marker_replay.stream
    )
    first_batch = messages(
        spark, [make_insert(1, 1), make_insert(1, 2), make_insert(2, 3)]
    )
    make_replay([first_batch, messages(spark, [make_insert(1, 4)], 3)]).feed(sink)
    assert sorted(collect_tuples(table.read().select("id"))) == [(1,), (2,), (4,)]
    assert collect_tuples(sink.held()) == [(2, 1, 2)]
    assert collect_tuples(sink.arrived.read().select("id").dropna()) == [(3,)]
