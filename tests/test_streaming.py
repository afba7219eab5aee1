"""Tests for streaming guarantees: ordering, restarts, strict mode and duplicate or late input."""

import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from rowtide.jobs import drills
from rowtide.jobs.ingest import ingest
from rowtide.jobs.maintenance import VerificationError
from rowtide.jobs.target import get_or_create_quarantine
from rowtide.model import POSITION_KEY, SOURCE_SPEC, TARGET
from rowtide.plans.ingest import (
    STREAM_CHANGES_TO_TABLE_SQL,
    stream_backlog_in_commits,
    strict_ingest_halts,
)
from rowtide.sources.datasets import load
from rowtide.sources.message_logs import FileMessageLog
from rowtide.streaming.replay import Replay
from rowtide.streaming.runner import CATCH_UP, CONTINUOUS, Schedule, run, start
from rowtide.streaming.upserts import CountingSink, EvolvingSink, MirrorSink, UpsertSink
from rowtide.tables.table import Table
from rowtide.tables.warehouse import Warehouse
from tests.support import (
    DAY_1,
    DAY_2,
    EPOCH,
    InjectedFailure,
    row_multiset,
    customer,
    make_envelope,
    local_path,
    messages,
    make_replay,
    run_sql,
    collect_tuples,
)

EARLY = DAY_1.replace(microsecond=100)
LATE = DAY_1.replace(microsecond=900)

# Each case holds changes as (op, updated_at, address), then the expected target and mirror rows.
CASES = [
    ([("r", DAY_1, "a"), ("u", DAY_1, "b")], [(DAY_1, "b")], [(DAY_1, "b")]),
    (
        [("c", DAY_1, "a"), ("u", DAY_2, "b")],
        [(DAY_1, "a"), (DAY_2, "b")],
        [(DAY_2, "b")],
    ),
    (
        [("c", DAY_2, "a"), ("u", DAY_1, "b")],
        [(DAY_2, "a"), (DAY_1, "b")],
        [(DAY_1, "b")],
    ),
    ([("c", EARLY, "a"), ("u", LATE, "b")], [(DAY_1, "b")], [(LATE, "b")]),
    ([("c", DAY_1, "a"), ("d", DAY_1, "a")], [], []),
    ([("c", DAY_1, "a"), ("d", None, None)], [(DAY_1, "a")], []),
    ([("c", None, "a"), ("d", None, None)], [], []),
    (
        [("c", DAY_1, "a"), ("d", DAY_1, "a"), ("c", DAY_1, "b")],
        [(DAY_1, "b")],
        [(DAY_1, "b")],
    ),
    ([("c", DAY_1, "a"), ("u", DAY_2, "b"), ("d", DAY_2, "b")], [(DAY_1, "a")], []),
    ([("u", DAY_1, "a")], [(DAY_1, "a")], [(DAY_1, "a")]),
    ([("d", DAY_1, "a")], [], []),
    ([("c", None, None)], [(EPOCH, "null")], [(None, None)]),
]


def make_create_events(*customer_ids: int) -> list[bytes]:
    return [
        make_envelope("c", customer(customer_id, DAY_1)) for customer_id in customer_ids
    ]


@pytest.mark.parametrize("steps_per_batch", [1, 3])
@pytest.mark.parametrize(
    ("sink", "spec", "outcome"), [(UpsertSink, TARGET, 1), (MirrorSink, SOURCE_SPEC, 2)]
)
def test_sink_output_is_independent_of_batch_size(
    spark, folder, sink, spec, outcome, steps_per_batch
):
    payloads = [None] * 3 * len(CASES)
    for customer_id, (steps, *_) in enumerate(CASES):
        for step, (op, *row) in enumerate(steps):
            payloads[step * len(CASES) + customer_id] = make_envelope(
                op, customer(customer_id, *row)
            )
    table = Table.create(folder, spec)
    batch_id = expr(f"msg_offset div {len(CASES) * steps_per_batch}")
    Replay(messages(spark, payloads), batch_id).feed(sink(table, None))
    expected = [
        customer(i, *row) for i, case in enumerate(CASES) for row in case[outcome]
    ]
    assert row_multiset(table.read()) == row_multiset(expected)


def test_ingest_unions_topics_and_resumes_from_checkpoint(spark, folder):
    log = FileMessageLog(folder / "log")
    warehouse = Warehouse(folder / "warehouse")

    def run_ingest() -> Table:
        return ingest(
            log, ["a", "b"], warehouse, folder / "checkpoint", schedule=CATCH_UP
        )

    # The second message is intentionally malformed.
    log.publish(messages(spark, [*make_create_events(1), b"\xff"], topic="a"))
    log.publish(messages(spark, make_create_events(2), topic="b"))
    log.publish(messages(spark, make_create_events(3), topic="other"))
    table = run_ingest()
    assert row_multiset(table.read().select("id")) == row_multiset([(1,), (2,)])
    quarantined_df = (
        get_or_create_quarantine(table).read().select(*POSITION_KEY, "msg_value")
    )
    assert collect_tuples(quarantined_df) == [("a", 0, 1, b"\xff")]

    table.overwrite(table.read().filter("false"))
    log.publish(messages(spark, make_create_events(4), first_offset=2, topic="a"))
    assert collect_tuples(run_ingest().read().select("id")) == [(4,)]
    assert table.commit() == run_ingest().commit()


def test_continuous_stream_commits_as_messages_arrive(spark, folder):
    assert CONTINUOUS.trigger == {"processingTime": "120 seconds"}
    log = FileMessageLog(folder / "log")
    table = Table.create(folder / "table", TARGET)
    schedule = replace(CONTINUOUS, interval_seconds=1)
    query = start(
        log.stream(), UpsertSink(table, None), folder / "checkpoint", schedule
    )
    try:
        for i in range(2):
            log.publish(messages(spark, make_create_events(i), first_offset=i))
            deadline = time.monotonic() + 120
            while table.commit().number < i and time.monotonic() < deadline:
                query.awaitTermination(0.2)
    finally:
        query.stop()
    assert table.read().count() == 2


def test_strict_ingest_reports_bad_message_and_fails_without_committing_batch(
    spark, folder, caplog
):
    table = Table.create(folder, TARGET)
    # The fourth message is intentionally malformed.
    messages_df = messages(
        spark, [*make_create_events(1, 2, 3), b"{bad", *make_create_events(4)]
    )
    replay = Replay(messages_df, expr("msg_offset div 2"))
    assert (
        drills.strict_failure(replay, table) == "bad_json in t, partition 0, offset 3"
    )
    assert caplog.text.count("restarts left") == 3
    assert row_multiset(table.read().select("id")) == row_multiset([(1,), (2,)])
    assert [
        path.name for path in local_path(replay.checkpoint).glob("commits/[0-9]*")
    ] == ["0"]


def test_mirror_sink_quarantines_messages_without_id(spark, folder):
    table = Table.create(folder, SOURCE_SPEC)
    replay = Replay(messages(spark, make_create_events(None, 1)), lit(0))
    replay.feed(MirrorSink(table, get_or_create_quarantine(table)))
    assert collect_tuples(
        get_or_create_quarantine(table).read().select("msg_offset", "reason")
    ) == [(0, "no_key")]


def test_schema_evolution_leaves_new_column_null_for_existing_rows(spark, folder):
    table = Warehouse(folder).create_table("sales.growing", TARGET)
    evolved_event = make_envelope(
        "c", customer(2, DAY_1), tier=3, Tier="ignored", write_id="reserved"
    )
    messages_df = messages(spark, [*make_create_events(1), evolved_event])
    Replay(messages_df, col("msg_offset")).feed(EvolvingSink(table, None))
    assert table.commit(0).spec.columns == TARGET.columns
    assert spark.table("sales.growing").columns == [
        *TARGET.columns,
        "tier",
        "write_id$",
    ]
    assert row_multiset(
        spark.table("sales.growing").select("id", "tier")
    ) == row_multiset([(1, None), (2, "3")])


def test_strict_drill_raises_if_ingest_does_not_fail(spark, awkward, monkeypatch):
    monkeypatch.setattr(drills, "strict_failure", lambda *args: None)
    with pytest.raises(VerificationError):
        strict_ingest_halts(spark, awkward)


def test_backlog_is_processed_exactly_once_in_bounded_commits(spark, awkward):
    report = stream_backlog_in_commits(spark, awkward).orderBy("commit_no").collect()
    backlog = sorted(
        set(
            collect_tuples(
                load(spark, awkward, "change_messages").select(*POSITION_KEY)
            )
        )
    )
    consumed, commit_sizes = [], Counter()
    for row in sorted(report):
        bounds = [
            (row.topic, row.msg_partition, offset)
            for offset in (row.first_offset, row.last_offset)
        ]
        positions = [
            position for position in backlog if bounds[0] <= position <= bounds[1]
        ]
        assert ([positions[0], positions[-1]], len(positions)) == (
            bounds,
            row.message_count,
        )
        consumed += positions
        commit_sizes[row.commit_no] += len(positions)
    assert consumed == backlog
    assert list(commit_sizes) == [1, 2, 3, 4, 5] and max(commit_sizes.values()) <= -(
        -len(backlog) // 4
    )
    assert (
        report[-1].table_rows == run_sql(awkward, STREAM_CHANGES_TO_TABLE_SQL).num_rows
    )


def test_restart_resumes_backlog_with_different_batch_limit(spark, folder):
    log = FileMessageLog(folder / "log")
    table = Table.create(folder / "table", CountingSink.SPEC)
    log.publish(messages(spark, make_create_events(*[1] * 7)))

    def inject_failure():
        raise InjectedFailure

    with pytest.raises(StreamingQueryException):
        run(
            log.paced([], 3),
            CountingSink(table, None),
            folder / "progress",
            Schedule(refill=inject_failure),
        )
    run(log.paced([], 2), CountingSink(table, None), folder / "progress")
    counts = [
        table.read(commit.number).first().applied_count for commit in table.history()
    ]
    assert counts == [3, 4, 6, 7]


def test_ingest_expires_old_commits(spark, folder):
    log = FileMessageLog(folder / "log")
    log.publish(messages(spark, make_create_events(1, 2)))
    args = log, [], Warehouse(folder / "warehouse"), folder / "checkpoint"
    table = ingest(*args, schedule=CATCH_UP, max_messages=1, kept_commits=1)
    assert [commit.number for commit in table.history()] == [1, 2]
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("sink", "spec"),
    [
        (UpsertSink, TARGET),
        (MirrorSink, SOURCE_SPEC),
        (CountingSink, CountingSink.SPEC),
        (EvolvingSink, TARGET),
    ],
)
def test_sink_ignores_offset_redelivered_in_later_batch(spark, folder, sink, spec):
    updates = [
        make_envelope("u", customer(1, DAY_1, address)) for address in ("old", "new")
    ]
    messages_df = messages(spark, [*updates, *make_create_events(2)])
    table = Table.create(folder, spec)
    batches = messages_df.filter("msg_offset < 2"), messages_df.filter(
        "msg_offset != 1"
    )
    make_replay(batches).feed(sink(table, None))
    expected = [(*customer(1, DAY_1, "new"), 2), (*customer(2, DAY_1), 1)]
    assert row_multiset(table.read()) == row_multiset(
        row[: len(spec.columns)] for row in expected
    )
