"""Tests that run plans on small synthetic datasets and compare with hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.model import UNAVAILABLE_PLACEHOLDER
from rowtide.operators import reconciliation
from rowtide.plans.catalog import all_plans
from rowtide.sources.datasets import SCHEMAS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    EPOCH,
    JOIN_DATE,
    row_multiset,
    make_change,
    image,
    physical_plan,
)

ONE_MICROSECOND = timedelta(microseconds=1)
MARCH_1, MARCH_8, MARCH_15 = (datetime(2024, 3, day) for day in (1, 8, 15))
NULLS = (None,) * 4
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint"


def values(address="a", updated_at=DAY_1) -> tuple:
    return "name 0", JOIN_DATE, updated_at, address


def row(customer_id, address="a", updated_at=DAY_1) -> tuple:
    return customer_id, *values(address, updated_at)


def sent(
    offset, op=None, content=None, *, partition=0, topic="t", at=DAY_1, lsn=None
) -> tuple:
    """Build a change message row, or a tombstone if `op` is omitted."""
    payload = {"op": op, "before" if op == "d" else "after": content and image(content)}
    value = op and json.dumps({"payload": {**payload, "source": {"lsn": lsn}}}).encode()
    return offset, topic, partition, None, value, at, 0


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a plan on the given tables. Log and dump rows are duplicated."""

    def run_plan(plan_name: str, **tables: list):
        for name, rows in tables.items():
            schema = SCHEMAS.get(name, EVENTS_SCHEMA)
            schema = to_arrow_schema(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            num_copies = (
                2 if name in ("change_messages", "row_changes", "customer_dumps") else 1
            )
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in rows[::-1] * num_copies
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return row_multiset(all_plans()[plan_name](spark, str(tmp_path)))

    return run_plan


def test_merge_outcomes(result):
    log = [
        sent(0, "c", row(1)),
        sent(1, "d", row(1)),
        sent(2, "d", row(1)),
        sent(3, at=DAY_3),
    ]
    log += [
        sent(4, "u", row(1), at=DAY_2),
        sent(5, "u", row(1, "a", DAY_1 + ONE_MICROSECOND), at=DAY_2),
    ]
    assert result(
        "merge_outcome_counts", lake_customers=[row(1)], change_messages=log
    ) == row_multiset([(DAY_1.date(), 0, 1, 1, 1), (DAY_2.date(), 1, 1, 0, 0)])


def test_rows_left_by_deletes(result):
    lake = [row(1), row(2), row(3), row(4), row(4, "b", DAY_2)]
    log = [
        sent(0, "d", (1, *NULLS), at=DAY_3),
        sent(1, "d", row(2)),
        sent(2, "d", (3, *NULLS)),
    ]
    log += [sent(3, "c", row(3, "b", DAY_2)), sent(4, "d", row(4, "b", DAY_2))]
    assert result(
        "rows_left_by_deletes", lake_customers=lake, change_messages=log
    ) == row_multiset([(*row(1), DAY_3), (*row(4), DAY_1)])


def test_stale_overwrites(result):
    log = [sent(9, "u", row(1), lsn=5), sent(0, "d", row(1), partition=1, lsn=4)]
    log += [sent(1, "u", row(2), lsn=5), sent(2, "u", row(2), lsn=5)]
    log += [sent(3, "u", row(3), lsn=5), sent(4, "u", row(3))]
    assert result("stale_overwrites", change_messages=log) == row_multiset(
        [(1, DAY_1, "t", 1, 0, 4, 5)]
    )


def test_write_amplification(result):
    next_batch_ts = DAY_1 + timedelta(seconds=120)
    log = [sent(0, "c", row(7)), sent(1, "u", row(7)), sent(2, "u", row(8))]
    log += [
        sent(3, "d", (7, *NULLS), at=next_batch_ts - ONE_MICROSECOND),
        sent(4, "c", row(7, "a", DAY_3), at=next_batch_ts),
    ]
    lake = [row(1), row(2), row(2, "a", DAY_2)]
    assert result(
        "write_amplification", lake_customers=lake, change_messages=log
    ) == row_multiset([(DAY_1, 3, 2, 2), (next_batch_ts, 1, 1, 0)])


def test_fill_unavailable_addresses(result):
    log = [
        sent(0, "c", row(1, "old")),
        sent(1, "u", row(1, None)),
        sent(2, "d", row(2, "gone")),
    ]
    log += [
        sent(3 + i, "u", row(customer_id, UNAVAILABLE_PLACEHOLDER))
        for i, customer_id in enumerate([1, 1, 2, 3, None])
    ]
    lake = [row(1, "stored"), row(2, "earlier"), row(2, "null", DAY_2)]
    filled = [(3, 1, None, "message"), (4, 1, None, "message"), (5, 2, "null", "table")]
    assert result(
        "fill_unavailable_addresses", lake_customers=lake, change_messages=log
    ) == row_multiset(("t", 0, *record) for record in [*filled, (6, 3, None, "none")])


def test_consumer_lag(result):
    log = [sent(5, at=DAY_1), sent(8, at=DAY_3), sent(9, at=DAY_2)]
    committed_offsets = [
        (str(offset), "t", 0, offset, DAY_1) for offset in (4, 5, 6, 10, 11)
    ]
    committed_offsets.append(("other", "T", 0, 6, DAY_1))
    assert result(
        "consumer_lag", change_messages=log, saved_offsets=committed_offsets
    ) == row_multiset(
        [
            ("4", "t", 0, "out_of_range", 5, 3, DAY_1),
            ("5", "t", 0, "saved", 5, 3, DAY_1),
            ("6", "t", 0, "saved", 6, 2, DAY_2),
            ("10", "t", 0, "saved", 10, 0, None),
            ("11", "t", 0, "out_of_range", 5, 3, DAY_1),
            ("other", "t", 0, "unsaved", 5, 3, DAY_1),
        ]
    )


def test_offsets_at_time(result):
    early = datetime(2024, 2, 15)
    late = datetime(2024, 2, 28, 23)
    log = [
        sent(1, at=early - ONE_MICROSECOND),
        sent(3, at=late - ONE_MICROSECOND),
        sent(4, at=early),
        sent(9, at=DAY_1),
    ]
    log.append(sent(0, at=late, partition=1))
    assert result("offsets_at_time", change_messages=log) == row_multiset(
        [
            (early, "t", 0, 3, late - ONE_MICROSECOND, 3),
            (late, "t", 0, 10, None, 0),
            (early, "t", 1, 0, late, 1),
            (late, "t", 1, 0, late, 1),
        ]
    )


def test_offset_gaps(result):
    log = [*map(sent, (3, 4, 6, 63, 64, 200)), sent(5, partition=1)]
    assert result("offset_gaps", change_messages=log) == row_multiset(
        [("t", 0, 5, 5, 1), ("t", 0, 7, 62, 56), ("t", 0, 65, 199, 135)]
    )


def test_ids_in_several_partitions(result):
    log = [
        sent(0, "c", row(1)),
        sent(0, "u", row(1, "b", DAY_1 + ONE_MICROSECOND), topic="u"),
    ]
    log += [
        sent(1, "c", row(None)),
        sent(2, "c", row("x")),
        sent(0, "d", (0, *NULLS), partition=1),
    ]
    log += [sent(3, "c", row(2)), sent(1, "x", row(2), partition=1)]
    assert result("ids_in_several_partitions", change_messages=log) == row_multiset(
        [(1, 2, 2, 1), (0, 2, 3, 0)]
    )


def test_id_outside_int64_range_is_treated_as_missing(result):
    ids = [2**63 - 1, 2**63, 2.0**63, -(2**63), -(2**63) - 1]
    log = [
        sent(offset, "c", row(customer_id)) for offset, customer_id in enumerate(ids)
    ]
    assert result("decode_changes", change_messages=log) == row_multiset(
        ("t", 0, offset, "INSERT", *row(customer_id))
        for offset, customer_id in enumerate([ids[0], 0, 0, ids[3], 0])
    )


def test_current_versions(result):
    future = datetime(2099, 1, 1)
    lake = [row(1, "first", EPOCH), row(1, "last", future), row(1), row(2)]
    assert result("current_customer_versions", lake_customers=lake) == row_multiset(
        [(*row(1, "last", future), 3, EPOCH), (*row(2), 1, DAY_1)]
    )


def test_enrich_events_as_of(result):
    expected = [
        (1, DAY_1 - ONE_MICROSECOND, 1, None, None, None),
        *[(2, DAY_2 - ONE_MICROSECOND, 1, DAY_1, "name 0", "a")] * 2,
        (2, DAY_2, 1, DAY_2, "name 0", "b"),
        (3, None, 1, None, None, None),
        (4, DAY_3, None, None, None, None),
        (5, DAY_3, 2, None, None, None),
    ]
    lake = [row(1), row(1, "b", DAY_2)]
    events = [record[:3] for record in expected]
    assert result(
        "enrich_events_as_of", lake_customers=lake, events=events
    ) == row_multiset(expected)


def test_soft_deletes(result):
    log = [
        make_change(1, "u", 1, "b"),
        make_change(2, "d", 1, at=DAY_2, old="ignored"),
        make_change(3, "d", 2),
    ]
    log += [
        make_change(4, "c", 2),
        make_change(5, "d", 9),
        make_change(6, "D", 3),
        make_change(7, "d", 4),
    ]
    source = [row(customer_id) for customer_id in (1, 2, 3, 4)]
    assert result(
        "soft_delete_replica", source_customers=source, row_changes=log
    ) == row_multiset(
        [
            (*row(1, "b"), True, DAY_2),
            (2, *NULLS, False, None),
            (*row(3), False, None),
            (*row(4), True, DAY_1),
        ]
    )


def test_replica_as_of_timestamp(result):
    log = [
        make_change(1, "u", 1, "b", MARCH_15),
        make_change(2, "d", 1, at=MARCH_15 + ONE_MICROSECOND),
    ]
    log += [
        make_change(3, "u", 2, "b", MARCH_8),
        make_change(4, "d", 2, at=MARCH_1),
        make_change(5, "u", 4, "c"),
    ]
    assert result(
        "replica_as_of", source_customers=[row(1), row(2), row(3)], row_changes=log
    ) == row_multiset([row(1, "b"), row(3), row(4, "c")])


def test_net_changes(result):
    log = [
        make_change(1, "u", 1, "b", MARCH_8 - ONE_MICROSECOND),
        make_change(2, "d", 1, at=MARCH_8),
    ]
    log += [make_change(3, "u", 2, "b", MARCH_8), make_change(4, "u", 2, "a", MARCH_8)]
    log += [
        make_change(5, "u", 3, "b", MARCH_15 - ONE_MICROSECOND),
        make_change(6, "u", 3, "c", MARCH_15),
    ]
    log += [
        make_change(7, "u", 4, None, MARCH_8),
        make_change(8, "u", 4, None, MARCH_8),
    ]
    source = [row(1), row(2), row(3)]
    assert result(
        "net_changes_in_window", source_customers=source, row_changes=log
    ) == row_multiset(
        [(1, "d", *values("b"), 1), (3, "u", *values("b"), 1), (4, "c", *NULLS, 2)]
    )


def test_customer_history(result):
    log = [
        make_change(1, "u", 1, "a"),
        make_change(2, "u", 1, "A", DAY_3),
        make_change(3, "d", 1, at=DAY_2),
    ]
    log += [
        make_change(4, "d", 1),
        make_change(5, "u", 1, "A"),
        make_change(6, "c", 2),
        make_change(7, "c", 2, NULLS),
    ]
    assert result(
        "customer_history", source_customers=[row(1)], row_changes=log
    ) == row_multiset(
        [
            (1, 1, *values("a"), None, 2, None, DAY_3, False),
            (1, 2, *values("A"), 2, 3, DAY_3, DAY_2, False),
            (1, 3, *values("A"), 5, None, DAY_1, None, True),
            (2, 1, *NULLS, 6, None, DAY_1, None, True),
        ]
    )


def test_column_change_audit(result):
    log = [
        make_change(
            1, "c", 1, ("name 0", None, DAY_1 + ONE_MICROSECOND, "null"), old="ignored"
        )
    ]
    log += [
        make_change(2, "d", 1),
        make_change(3, "u", 1, "b"),
        make_change(4, "u", 1, "b"),
    ]
    column_changes = [
        ("date_of_joining", "2020-01-01", None),
        ("updated_at", "2024-01-01 00:00:00.000000", "2024-01-01 00:00:00.000001"),
        ("address", None, "null"),
    ]
    assert result(
        "column_change_audit", source_customers=[row(1, None)], row_changes=log
    ) == row_multiset(
        (1, column, 1, DAY_1, old, new) for column, old, new in column_changes
    )


def test_broken_change_chains(result):
    log = [
        make_change(1, "c", 1, "b"),
        make_change(2, "u", 1, "c", old="b"),
        make_change(3, "u", 1, "d"),
    ]
    log += [
        make_change(4, "d", 1, old=NULLS),
        make_change(5, "d", 1),
        make_change(6, "u", 1, None, old="x"),
    ]
    log.append(make_change(7, "d", 1, old=NULLS))
    violations = (
        "create_of_present",
        "old_row_differs",
        "delete_of_absent",
        "update_of_absent",
    )
    assert result(
        "broken_change_chains", source_customers=[row(1)], row_changes=log
    ) == row_multiset(
        (lsn, 1, violation) for lsn, violation in zip((1, 4, 5, 6), violations)
    )


def test_late_changes(result):
    timestamps = [DAY_2, DAY_2 - ONE_MICROSECOND, None, DAY_3]
    log = [
        make_change(lsn, "u", 1, values("a", ts)) for lsn, ts in enumerate(timestamps)
    ]
    log += [
        make_change(4, "d", 1),
        make_change(5, "c", 1, values("a", DAY_2)),
        make_change(6, "c", 2, "a"),
    ]
    assert result(
        "late_changes", source_customers=[row(1, "a", DAY_2)], row_changes=log
    ) == row_multiset(
        [
            (1, 1, DAY_2 - ONE_MICROSECOND, DAY_2, 1),
            (5, 1, DAY_2, DAY_3, 86_400_000_000),
        ]
    )


def test_daily_live_customers(result):
    log = [
        make_change(1, "c", 1, at=DAY_3),
        make_change(2, "u", 3, at=DAY_2),
        make_change(3, "d", 3, at=DAY_1),
    ]
    log += [make_change(4, "d", 3, at=DAY_2), make_change(5, "t", 1, at=MARCH_1)]
    assert result(
        "daily_live_customers", source_customers=[row(1), row(2)], row_changes=log
    ) == row_multiset(
        [(DAY_1.date(), 0, 1, 1), (DAY_2.date(), 1, 0, 2), (DAY_3.date(), 0, 0, 2)]
    )


def test_history_from_dumps(result):
    first_date, second_date, third_date = (date(2024, 2, day) for day in (1, 2, 20))
    dumps = [
        (1, first_date, *NULLS),
        (1, second_date, *NULLS),
        (1, third_date, *values()),
    ]
    dumps += [(2, first_date, *values()), (2, third_date, *values())]
    assert result("history_from_dumps", customer_dumps=dumps) == row_multiset(
        [
            (1, first_date, third_date, *NULLS),
            (1, third_date, None, *values()),
            (2, first_date, second_date, *values()),
            (2, third_date, None, *values()),
        ]
    )


def test_transaction_summaries(result):
    log = [
        make_change(1, "d", 1, at=DAY_2, tx=7),
        make_change(4, "c", 2, tx=7),
        make_change(5, "u", 2, tx=7),
    ]
    log += [
        make_change(2, "u", 1, tx=8),
        make_change(6, "t", 3, at=DAY_3, tx=8),
        make_change(7, "U", 1, tx=9),
    ]
    assert result("transaction_summary", row_changes=log) == row_multiset(
        [(7, DAY_2, 1, 5, 1, 1, 1, 2), (8, DAY_1, 2, 2, 0, 1, 0, 1)]
    )


def test_reverts_largest_transaction_breaking_ties_by_lowest_id(result):
    steps = [
        ("u", 1, "x"),
        ("u", 2, "x"),
        ("u", 2, "a"),
        ("c", 3, "x"),
        ("d", 4),
        ("d", 5),
    ]
    log = [make_change(10 + i, *step, tx=7) for i, step in enumerate(steps)]
    log += [
        make_change(1, "u", 4, "b", tx=8),
        *(make_change(20 + i, "u", 1, "a", tx=8) for i in range(5)),
    ]
    source = [row(1), row(2), row(4)]
    assert result(
        "revert_transaction", source_customers=source, row_changes=log
    ) == row_multiset(
        [
            (1, 7, "conflict", *values()),
            (2, 7, "none", *values()),
            (3, 7, "delete", *NULLS),
            (4, 7, "restore", *values("b")),
            (5, 7, "none", *NULLS),
        ]
    )


def test_snapshot_differences(result):
    latest_snapshot = [(1, *NULLS), row(2, None), row(3), (4, *NULLS)]
    dumps = [
        (5, DAY_1.date(), *NULLS),
        *((record[0], DAY_2.date(), *record[1:]) for record in latest_snapshot),
    ]
    source = [
        (1, *NULLS),
        row(2, "null"),
        row(3, "a", DAY_1 + ONE_MICROSECOND),
        (5, *NULLS),
    ]
    assert result(
        "diff_snapshots", customer_dumps=dumps, source_customers=source
    ) == row_multiset(
        [
            (2, "u", *values(None), *values("null")),
            (3, "u", *values(), *values("a", DAY_1 + ONE_MICROSECOND)),
            (4, "d", *NULLS, *NULLS),
            (5, "c", *NULLS, *NULLS),
        ]
    )


def test_polling_misses(result):
    dumps = [(customer_id, DAY_2.date(), *values()) for customer_id in (1, 2, 3, 4)]
    source = [
        row(1),
        row(2, "b", DAY_2),
        row(3, "a", None),
        row(5, "a", DAY_2 - ONE_MICROSECOND),
    ]
    assert result(
        "polling_misses", customer_dumps=dumps, source_customers=source
    ) == row_multiset([(3, "null_time"), (4, "deleted"), (5, "old_time")])


def test_detects_drifted_id_ranges_without_shuffling_full_rows(result, monkeypatch):
    materialized_dfs = []
    materialize = reconciliation.materialize

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(reconciliation, "materialize", materialize_spy)
    log = [
        make_change(1, "u", 17, "b"),
        make_change(2, "d", 5000),
        make_change(3, "c", -1),
        make_change(4, "u", 9000, "a"),
    ]
    log.append(make_change(5, "d", 100, at=MARCH_8))
    source = [row(customer_id) for customer_id in range(10_000)]
    assert result(
        "drifted_id_ranges", source_customers=source, row_changes=log
    ) == row_multiset([(16, 31, 16, 16), (4992, 5007, 15, 16), (-16, -1, 1, 0)])
    nodes = "\n\n".join(
        physical_plan(df, "formatted") for df in materialized_dfs
    ).split("\n\n")
    exchanges = [
        node for node in nodes if "Exchange" in node.strip().partition("\n")[0]
    ]
    assert exchanges and not any(
        "name" in node or "address" in node for node in exchanges
    )


def test_reconcile_source_and_target(result):
    source = [
        row(1),
        row(2, "b"),
        row(3),
        (4, *NULLS),
        row(6, "a", DAY_1 + 999 * ONE_MICROSECOND),
    ]
    lake = [row(1), row(2), row(3), row(3, "b", DAY_2), row(5), row(6)]
    log = [sent(0, "d", row(1)), sent(1, "c", (4, *NULLS))]
    tables = {
        "source_customers": source,
        "lake_customers": lake,
        "change_messages": log,
    }
    statuses = "missing", "stale", "extra_versions", "equal", "orphan", "equal"
    assert result("reconcile_source_and_table", **tables) == row_multiset(
        zip(range(1, 7), statuses, (0, 1, 2, 1, 1, 1))
    )
