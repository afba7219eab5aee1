"""Small input tables full of edge cases. All rows, including corrupt ones, are synthetic test data.

The data is skewed: one hot key accounts for a third of all rows. Values repeat often to produce
ties, no-op updates and boundary cases. Timestamps include the daylight saving time gap, and ids
include the int64 minimum and maximum.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.model import UNAVAILABLE_PLACEHOLDER, VALUES
from tests.support import image, micros

HOT_ID = 7
IDS = [*range(-2, 40), 99, 100, 101, 255, 256, 4096, 70_000, 2**40, 2**63 - 1, -(2**63)]
TEXTS = [
    "",
    " ",
    "null",
    "NULL",
    "O'Neil",
    'a"b\\c',
    "x\ny\r\nz",
    "é",
    "é",
    "12",
    "[a]",
    "🌿",
]
NAMES = [*TEXTS, "🌿" * 100, "n" * 101]
DATES = [date(1969, 12, 31), date(1970, 1, 1), date(2023, 2, 28), date(2024, 3, 10)]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 998_500),
    datetime(1970, 1, 1),
    datetime(2024, 1, 10, 12),
    datetime(2024, 1, 15),
    datetime(2024, 1, 17),
    datetime(2024, 2, 7, 23, 59, 59, 999_100),
    datetime(2024, 2, 7, 23, 59, 59, 999_900),
    datetime(2024, 3, 10, 2, 30, 0, 250_000),
    datetime(9999, 12, 31, 23, 59, 59),
]
TOPICS = ["a.public.customers", "B/odd topic=%20"]

BAD_VALUES = [
    b"",
    b" ",
    b"{bad",
    b"\xff\xfe",
    b"null",
    b"[1]",
    b'{"payload":null}',
    b'{"payload":{"op":"C"}}',
    b'{"payload":{"op":["c"]}}',
    b"{'payload':{'op':'c'}}",
    b'{"payload":{"op":"c"}} trailing',
    b'{"payload":{"op":"c","after":{"name":"\xff"}}}',
]
EDGE_CASE_MEMBERS = [
    None,
    True,
    False,
    "7",
    "-7",
    " 7",
    "x",
    1.5,
    -1.5,
    12,
    {"a": 1},
    [7],
    10**18,
]
EXTRA_MEMBERS = [
    "tier",
    "Name",
    "op",
    "topic",
    "_deleted",
    "updated_at_day",
    "9lives",
    "a-b",
    "",
]

_VALUE_FIELDS = [
    ("name", pa.string()),
    ("date_of_joining", pa.date32()),
    ("updated_at", pa.timestamp("us")),
    ("address", pa.string()),
]
_MESSAGE_FIELDS = [
    ("msg_offset", pa.int64()),
    ("topic", pa.string()),
    ("msg_partition", pa.int32()),
    ("msg_key", pa.binary()),
    ("msg_value", pa.binary()),
    ("msg_time", pa.timestamp("us")),
    ("msg_time_type", pa.int32()),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _TableGenerator(Random(seed))
    for table_name in (
        "change_messages",
        "saved_offsets",
        "lake_customers",
        "customer_dumps",
        "source_customers",
        "row_changes",
        "update_requests",
        "customer_intake",
        "events",
        "orders",
        "customer",
        "transaction_messages",
        "snapshot_chunks",
        "snapshot_rows",
    ):
        fields, rows = getattr(generator, table_name)()
        generator.random.shuffle(rows)
        schema = pa.schema(fields)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{table_name}.parquet")


class _TableGenerator:
    """Generate test tables. Each public method returns one table's schema fields and rows."""

    def __init__(self, rng: Random):
        self.random = rng
        self._pick = rng.choice
        self._lsns = [-100]

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _maybe(self, value):
        return None if self._chance(0.15) else value

    def _id(self) -> int:
        return HOT_ID if self._chance(1 / 3) else self._pick(IDS)

    def _values(self) -> tuple:
        if self._chance(0.4):
            return self._pick([(None,) * 4, ("null", DATES[1], TIMES[1], "null")])
        return tuple(
            self._maybe(self._pick(options)) for options in (NAMES, DATES, TIMES, TEXTS)
        )

    def _with_copies(self, rows: list) -> list:
        return rows + self.random.sample(rows, len(rows) // 10) + rows[5:6] * 20

    def _envelope(self, customer_id: int, op: str, sent_at: datetime) -> bytes:
        row = image((customer_id, *self._values()))
        if self._chance(0.2):
            row["address"] = UNAVAILABLE_PLACEHOLDER
        if self._chance(0.3):
            row[self._pick([*row, *EXTRA_MEMBERS])] = self._pick(EDGE_CASE_MEMBERS)
        if self._chance(0.1):
            del row[self._pick(list(row))]
        commit_ms = micros(sent_at) // 1000 - self.random.randrange(-50, 5000)
        source = {
            "lsn": self._pick([*range(30), None, "3", 2.5]),
            "ts_ms": self._maybe(commit_ms),
        }
        source["txId"] = self._pick([commit_ms % 90] * 20 + [None, "5", 2**62])
        row_image = self._pick([None, "text", [1]]) if self._chance(0.03) else row
        payload = {
            "op": op,
            "before" if op == "d" else "after": row_image,
            "source": source,
        }
        return json.dumps(
            payload if self._chance(0.05) else {"payload": payload}
        ).encode()

    def change_messages(self):
        rows = []
        for topic, partition in [(topic, p) for topic in TOPICS for p in (0, 2, 10)]:
            offset = self._pick([0, 60, 2**40])
            sent_at = self._pick([TIMES[0], *TIMES[5:8]])
            customer_id = HOT_ID
            for _ in range(120):
                offset += self._pick([1] * 8 + [2, 70])
                sent_at += timedelta(
                    seconds=self._pick([0, 0, 1, 60, 120, 120.000001, -120])
                )
                if self._chance(0.2):
                    value = None
                elif partition and self._chance(0.08):
                    value = self._pick(BAD_VALUES)
                else:
                    customer_id = self._id()
                    value = self._envelope(customer_id, self._pick("cruudd"), sent_at)
                key = self._maybe(b'{"payload":{"id":%d}}' % customer_id)
                rows.append((offset, topic, partition, key, value, sent_at, 0))
        return _MESSAGE_FIELDS, self._with_copies(rows)

    def transaction_messages(self):
        rows = []
        for offset in range(200):
            tx_marker = {
                "status": self._pick(["END"] * 6 + ["BEGIN", "end"]),
                "txId": self._pick([*range(95), 2**62, "5", 5.5, None]),
                "event_count": self._pick([*range(-1, 9), "1", 1.5, None]),
            }
            value = json.dumps({"payload": tx_marker}).encode()
            value = self._pick([value] * 9 + [None, value[:-1], value + b"x"])
            rows.append(
                (offset, "marks", offset % 2, None, value, self._pick(TIMES), 0)
            )
        return _MESSAGE_FIELDS, self._with_copies(rows)

    def snapshot_chunks(self):
        rows = []
        for chunk_id in range(0, 60, 2):
            start = self.random.randrange(len(self._lsns))
            low = self._lsns[start]
            high = self._lsns[start : start + self._pick([1, 2, 60])][-1]
            rows.append((chunk_id, IDS[-1], IDS[-2], low, self._maybe(high)))
        rows += [
            (n, IDS[-1], IDS[-2], self._lsns[-3], self._lsns[-1]) for n in (60, 61)
        ]
        columns = "chunk_id", "id_from", "id_to", "low_lsn", "high_lsn"
        return [(name, pa.int64()) for name in columns], rows

    def snapshot_rows(self):
        keys = {(self._id(), self.random.randrange(64)) for _ in range(900)}
        rows = [(*key, *self._values()) for key in sorted(keys)]
        fields = [("id", pa.int64()), ("chunk_id", pa.int64()), *_VALUE_FIELDS]
        return fields, self._with_copies(rows)

    def saved_offsets(self):
        rows = [
            (
                group,
                topic,
                partition,
                self._pick([0, 130, 300, 2**40 + 200, 2**50]),
                TIMES[5],
            )
            for group in ("table_writer", "Table_Writer", "audit")
            for topic in (*TOPICS, "gone")
            for partition in (0, 2)
        ]
        fields = [
            ("group_id", pa.string()),
            ("topic", pa.string()),
            ("msg_partition", pa.int32()),
            ("next_offset", pa.int64()),
            ("saved_at", pa.timestamp("us")),
        ]
        return fields, rows

    def lake_customers(self):
        timestamps = sorted(
            {ts - timedelta(microseconds=ts.microsecond % 1000) for ts in TIMES}
        )
        rows = [
            (
                customer_id,
                self._pick(["null", "é"]),
                self._pick(DATES[:2]),
                ts,
                self._pick(TEXTS[:3]),
            )
            for customer_id in IDS
            for ts in timestamps
            if customer_id == HOT_ID or self._chance(0.2)
        ]
        return [("id", pa.int64()), *_VALUE_FIELDS], rows

    def customer_dumps(self):
        dump_dates = [
            date(2024, 1, 1),
            date(2024, 1, 2),
            date(2024, 1, 9),
            date(2024, 1, 15),
        ]
        rows = [
            (n, day, *self._values())
            for n in IDS
            for day in dump_dates
            if self._chance(0.8)
        ]
        fields = [("id", pa.int64()), ("dump_date", pa.date32()), *_VALUE_FIELDS]
        return fields, self._with_copies(rows)

    def source_customers(self):
        rows = [(n, *self._values()) for n in IDS if n == HOT_ID or self._chance(0.8)]
        return [("id", pa.int64()), *_VALUE_FIELDS], rows

    def row_changes(self):
        rows, lsn, tx_counter = [], -5, 0
        for commit_ts in (datetime(2024, 3, day) for day in (1, 8, 10, 15, 16, 22, 24)):
            for _ in range(90):
                lsn += self._pick([1, 1, 5, 2**40])
                self._lsns.append(lsn)
                tx_counter += self._chance(0.6)
                commit_ts += timedelta(
                    seconds=self._pick([0, 0, 0, 600, 1800, 1800.000001, -1800])
                )
                op = self._pick([*"ccuuuudd", "U", "t"])
                prior_id = self._id() if self._chance(0.5) else None
                before, after = (
                    self._maybe(dict(zip(VALUES, self._values()))) for _ in range(2)
                )
                tx_id = 3 if self._chance(0.05) else tx_counter
                rows.append(
                    (lsn, tx_id, commit_ts, op, self._id(), prior_id, before, after)
                )
        fields = [
            ("lsn", pa.int64()),
            ("tx_id", pa.int64()),
            ("committed_at", pa.timestamp("us")),
            ("op", pa.string()),
            ("id", pa.int64()),
            ("prior_id", pa.int64()),
            ("old_row", pa.struct(_VALUE_FIELDS)),
            ("new_row", pa.struct(_VALUE_FIELDS)),
        ]
        return fields, self._with_copies(rows)

    def update_requests(self):
        rows = []
        for request_id in range(0, 600, 3):
            id_from = self._id()
            id_to = id_from if self._chance(0.6) else self._pick(IDS)
            bounds = [
                None if self._chance(0.02) else bound for bound in (id_from, id_to)
            ]
            columns = self.random.choices(VALUES, k=self._pick([1, 1, 2]))
            if self._chance(0.15):
                columns = self._pick(
                    [None, [], ["Name"], ["name", None], ["address", "id"]]
                )
            rows.append(
                (request_id, self._pick(TIMES), *bounds, columns, *self._values())
            )
        fields = [
            ("request_id", pa.int64()),
            ("issued_at", pa.timestamp("us")),
            ("id_from", pa.int64()),
            ("id_to", pa.int64()),
            ("set_columns", pa.list_(pa.string())),
            *((f"new_{name}", data_type) for name, data_type in _VALUE_FIELDS),
        ]
        return fields, rows

    def customer_intake(self):
        rows = [(line_no, *self._values()) for line_no in range(-10, 6100, 3)]
        rows.append((10**12, "long", DATES[0], TIMES[0], "line\n" * 12_000))
        return [("line_no", pa.int64()), *_VALUE_FIELDS], rows

    def events(self):
        rows = [
            (n // 2, self._maybe(self._pick(TIMES)), self._maybe(self._id()))
            for n in range(400)
        ]
        fields = [
            ("event_id", pa.int64()),
            ("ts", pa.timestamp("us")),
            ("user_id", pa.int64()),
        ]
        return fields, self._with_copies(rows)

    def _amount(self) -> float | None:
        edge_cases = [
            float("nan"),
            float("inf"),
            -0.0,
            5e-324,
            1.7976931348623157e308,
            0.1 + 0.2,
        ]
        return self._maybe(self._pick([*edge_cases, self.random.uniform(-1e7, 1e7)]))

    def orders(self):
        rows = []
        for order_key in range(200):
            _, _, ts, text = self._values()
            status = self._pick([text, "F", "P", "p"])
            priority = self._pick(["5-LOW", "1", None])
            rows.append(
                (
                    order_key,
                    self._maybe(self._id()),
                    status,
                    self._amount(),
                    ts,
                    priority,
                )
            )
        fields = [
            ("o_orderkey", pa.int64()),
            ("o_custkey", pa.int64()),
            ("o_orderstatus", pa.string()),
            ("o_totalprice", pa.float64()),
            ("o_orderdate", pa.timestamp("us")),
            ("o_orderpriority", pa.string()),
        ]
        return fields, rows

    def customer(self):
        rows = [
            (n, self._values()[0], self._amount()) for n in IDS if self._chance(0.8)
        ]
        fields = [
            ("c_custkey", pa.int64()),
            ("c_name", pa.string()),
            ("c_acctbal", pa.float64()),
        ]
        return fields, rows
