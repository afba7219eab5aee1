"""Tests for CDC envelope decoding. All messages, including malformed ones, are synthetic."""

import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowtide.functions.json_values import LENIENT_DECODER, STRICT_DECODER
from rowtide.model import CUSTOMER_COLUMNS
from rowtide.operators import envelopes
from rowtide.operators.log_health import find_defaulted_fields, profile_image_fields
from rowtide.operators.publishing import snapshot_events, to_messages
from rowtide.session import tuned
from tests.support import (
    DAY_1,
    EPOCH,
    row_multiset,
    make_df,
    messages,
    physical_plan,
    collect_tuples,
)

CREATE = b'{"payload":{"op":"c"}}'

FAILURE_REASON_CASES = {
    None: None,
    CREATE: None,
    b" \n" + CREATE + b"\t": None,
    b'{"payload":{"op":"\\u0063"}}': None,
    b'{"payload":{"op":"x","op":"c"}}': None,
    b'{"payload":{"op":"c","after":7,"source":"x"}}': None,
    b"": "empty",
    b" ": "bad_json",
    b"{bad": "bad_json",
    CREATE[:-1]: "bad_json",
    CREATE + b"x": "bad_json",
    CREATE + CREATE: "bad_json",
    CREATE + b"," + CREATE: "bad_json",
    CREATE + b"]}": "bad_json",
    CREATE + b',{"checksum":0}]}': "bad_json",
    b"\xef\xbb\xbf" + CREATE: "bad_json",
    b"{'payload':{'op':'c'}}": "bad_json",
    b'{"payload":{"op":"c",}}': "bad_json",
    b'{"payload":{"op":"c","x":NaN}}': "bad_json",
    b'{"payload":{"op":"c","x":01}}': "bad_json",
    b'{"payload":{"op":"c","x":"a\tb"}}': "bad_json",
    b'{"payload":{"op":"c","x":"\\q"}}': "bad_json",
    b'{"payload":{"op":"c","x":"\xff"}}': "bad_json",
    b"null": "no_payload",
    b"7": "no_payload",
    b"[" + CREATE + b"]": "no_payload",
    b'{"Payload":{"op":"c"}}': "no_payload",
    b'{"op":"c","after":{"id":1}}': "no_payload",
    b'{"payload":null}': "unknown_op",
    b'{"payload":{}}': "unknown_op",
    b'{"payload":[{"op":"c"}]}': "unknown_op",
    b'{"payload":{"op":"C"}}': "unknown_op",
    b'{"payload":{"op":"c "}}': "unknown_op",
    b'{"payload":{"OP":"c"}}': "unknown_op",
    b'{"payload":{"op":"c"},"payload":1}': "unknown_op",
}

# Each case is (field name, raw JSON, expected lenient value, expected strict value).
MEMBER_CASES = [
    ("id", "7", 7, 7),
    ("id", '"-007"', -7, None),
    ("id", '"7\\n"', 0, None),
    ("id", '"+7"', 0, None),
    ("id", '"\\u0667"', 0, None),
    ("id", "-1.9", -1, None),
    ("id", "7.0", 7, None),
    ("id", "1e2", 100, None),
    ("id", "true", 1, None),
    ("id", "[7]", 0, None),
    ("id", "9223372036854775807", 2**63 - 1, 2**63 - 1),
    ("id", "9223372036854775808", 0, None),
    ("id", '"9223372036854775808"', 0, None),
    ("id", "1e400", 0, None),
    ("id", '1,"id":2', 2, 2),
    ("id", '1,"id":"3"', 3, None),
    ("id", '1,"ID":2', 1, 1),
    ("name", '"12"', "12", "12"),
    ("name", '"{a"', "{a", "{a"),
    ("name", '""', "", ""),
    ("name", '"\\ud83c\\udf3f\\u0000"', "🌿\0", "🌿\0"),
    ("name", "1200", "1200", None),
    ("name", "1.90", "1.9", None),
    ("name", "2.0", "2.0", None),
    ("name", "-1e400", "-Infinity", None),
    ("name", "false", "false", None),
    ("name", "null", "null", None),
    ("name", '{"a":1}', "", None),
    ("name", "[]", "", None),
    ("date_of_joining", "-1", date(1969, 12, 31), date(1969, 12, 31)),
    ("date_of_joining", "-719162", date.min, date.min),
    ("date_of_joining", "2932896", date.max, date.max),
    ("date_of_joining", "2932897", EPOCH.date(), None),
    ("date_of_joining", '"2024-01-01"', EPOCH.date(), None),
    (
        "updated_at",
        "-1500",
        EPOCH - timedelta(0, 0, 1000),
        EPOCH - timedelta(0, 0, 1500),
    ),
    ("updated_at", "-999", EPOCH, EPOCH - timedelta(0, 0, 999)),
    ("updated_at", "-62135596800000000", datetime.min, datetime.min),
    ("updated_at", "-62135596800000001", EPOCH, None),
    ("updated_at", "253402300800000000", EPOCH, None),
]


def decode_values(spark, values, decoder) -> dict[int, dict]:
    decoded_df = envelopes.decode(messages(spark, values), reading=decoder)
    rows = decoded_df.select("msg_offset", *CUSTOMER_COLUMNS).toArrow().to_pylist()
    return {row.pop("msg_offset"): row for row in rows}


def test_reports_parse_failure_reasons(spark):
    parsed_df = envelopes.parse_envelopes(messages(spark, FAILURE_REASON_CASES)).select(
        "msg_value", envelopes.REASON_COLUMN
    )
    assert dict(collect_tuples(parsed_df)) == FAILURE_REASON_CASES


@pytest.mark.parametrize(
    ("reading", "column"), [(LENIENT_DECODER, 2), (STRICT_DECODER, 3)]
)
def test_decodes_field_values(spark, reading, column):
    template = '{"payload":{"op":"u","after":{"name":"n","address":"a","%s":%s}}}'
    rows = decode_values(
        spark, [(template % case[:2]).encode() for case in MEMBER_CASES], reading
    )
    actual = [
        (*case[:2], rows[offset][case[0]]) for offset, case in enumerate(MEMBER_CASES)
    ]
    assert actual == [(*case[:2], case[column]) for case in MEMBER_CASES]


def test_delete_uses_before_image(spark):
    value = b'{"payload":{"op":"d","before":{"id":4,"name":null},"after":{"id":5,"address":"x"}}}'
    row = decode_values(spark, [value], LENIENT_DECODER)[0]
    assert tuple(row.values()) == (4, "null", EPOCH.date(), EPOCH, "")


def reference_decode_image(image: dict, lenient: bool) -> dict:
    def decode_number(name, convert):
        value = image.get(name)
        is_digits = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
        if lenient and (is_digits or isinstance(value, (bool, float))):
            value = int(value)
        try:
            if type(value) is int and -(2**63) <= value < 2**63:
                return convert(value)
        except OverflowError:
            pass
        return convert(0) if lenient else None

    def decode_string(name):
        value = image.get(name, [])
        if isinstance(value, str):
            return value
        if lenient:
            return "" if isinstance(value, (list, dict)) else json.dumps(value)
        return None

    def to_timestamp(micros):
        exact = EPOCH + timedelta(microseconds=micros)
        return (
            EPOCH + timedelta(milliseconds=int(Decimal(micros) / 1000))
            if lenient
            else exact
        )

    return {
        "id": decode_number("id", int),
        "name": decode_string("name"),
        "date_of_joining": decode_number(
            "date_of_joining", lambda days: EPOCH.date() + timedelta(days)
        ),
        "updated_at": decode_number("updated_at", to_timestamp),
        "address": decode_string("address"),
    }


any_member = st.one_of(
    st.integers(-(2**64), 2**64),
    st.integers(-9999, 9999).map(lambda quarters: quarters / 4),
    st.text(max_size=6),
    st.text("-0123456789e.", max_size=6),
    st.sampled_from([None, True, False, [], [1], {"id": 1}, "true", "null"]),
)
any_image = st.fixed_dictionaries(
    {}, optional=dict.fromkeys(CUSTOMER_COLUMNS, any_member)
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(images=st.lists(any_image, min_size=100, max_size=100), defaulted=st.booleans())
def test_image_decoding_matches_python_reference(spark, images, defaulted):
    images = images + [{"name": "n", "address": "a", **image} for image in images]
    values = [
        json.dumps({"payload": {"op": "c", "after": image}}).encode()
        for image in images
    ]
    expected = {
        offset: reference_decode_image(image, defaulted)
        for offset, image in enumerate(images)
    }
    assert (
        decode_values(spark, values, LENIENT_DECODER if defaulted else STRICT_DECODER)
        == expected
    )


def test_all_supported_types_round_trip(spark):
    schema = StructType.fromDDL(
        """k int, text string, tiny tinyint, flag boolean, raw binary, money decimal(38, 10),
        single float, wide double, day date, local timestamp_ntz, instant timestamp"""
    )
    money = Decimal("1234567890123456789012345678.0123456789")
    values = [
        (
            -128,
            True,
            b"\0\xff" * 90,
            money,
            0.1,
            0.1 + 0.2,
            date.min,
            datetime.max,
            DAY_1,
        ),
        (
            0,
            False,
            b"",
            Decimal("1e-10"),
            float("nan"),
            -0.0,
            date.max,
            datetime.min,
            EPOCH,
        ),
        (None,) * 9,
    ]
    # A null string forces the exact decoding path, so every value is tested on both paths.
    rows = [(text, *rest) for text in ("words", None) for rest in values]
    source_df = make_df(spark, [(key, *row) for key, row in enumerate(rows)], schema)
    messages_df = to_messages(
        snapshot_events(source_df, ["k"], DAY_1), "t", partitions=3
    )
    assert row_multiset(
        envelopes.decode(messages_df, schema, STRICT_DECODER).select(*source_df.columns)
    ) == row_multiset(source_df)


def test_profile_counts_duplicate_field_once_with_last_type(spark):
    value = b'{"payload":{"op":"c","after":{"id":1,"x":{"y":1},"x":[],"Id":null}}}'
    profile_df = profile_image_fields(messages(spark, [value])).select(
        "member", "json_type", "is_declared"
    )
    expected = [("id", "number", True), ("x", "array", False), ("Id", "null", False)]
    assert row_multiset(profile_df) == row_multiset(expected)


def test_out_of_range_integers_are_reported_as_missing(spark):
    image = (
        '"id":9223372036854775808,"name":"","date_of_joining":2932897,"updated_at":1.0'
    )
    value = b'{"payload":{"op":"c","after":{%s,"address":null}}}' % image.encode()
    assert dict(
        collect_tuples(
            find_defaulted_fields(messages(spark, [value])).select("member", "cause")
        )
    ) == {
        "id": "missing",
        "date_of_joining": "missing",
        "updated_at": "wrong_type",
        "address": "null_value",
    }


def test_rejects_column_name_conflicting_with_message_column(spark):
    with pytest.raises(ValueError, match="topic"):
        envelopes.decode(
            messages(spark, []), StructType.fromDDL("id int, Topic string")
        )


def test_generated_methods_stay_below_jit_size_limit(spark, awkward, capsys):
    messages_df = spark.read.parquet(f"{awkward}/change_messages.parquet")
    with tuned(spark, "spark.sql.adaptive.enabled", "false"):
        envelopes.changelog(messages_df).explain("codegen")
        find_defaulted_fields(messages_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_filters_do_not_duplicate_json_parsing(spark, awkward):
    messages_df = spark.read.parquet(f"{awkward}/change_messages.parquet")
    plan = physical_plan(
        envelopes.changelog(messages_df).filter("id > 3 AND name != address")
    )
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
    assert "Python" not in plan
