"""Decode CDC messages into typed rows.

A message's value is a JSON envelope, ``{"payload": {"op": ..., "before": ..., "after": ...}}``.
Each message is classified as one of:

* tombstone: has a null value and only signals to the broker that a key was deleted;
* valid: well-formed UTF-8 JSON whose op is c (create), r (snapshot read), u (update) or d (delete);
* invalid: anything else.

A message's row image is ``before`` for a delete and ``after`` otherwise.

Most messages are regular, meaning they are valid and their fields have the declared types. These
take the fast path, a single ``from_json`` pass. Because ``from_json`` cannot distinguish null from
missing or 12 from "12", the rest fall back to variant parsing, which is exact but several times
slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    expr,
    from_json,
    lit,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rowtide.functions.evaluation import with_column_no_pushdown, apply_without_codegen
from rowtide.functions.json_values import (
    LENIENT_DECODER,
    FieldDecoder,
    parse_strict_integer,
    parse_strict_string,
    member,
    get_wire_type,
)
from rowtide.model import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_KEY,
    VERSION_KEY,
)
from rowtide.operators.keyed import DELETED_COLUMN, latest_per_key

OP_COLUMN = "_op"
REASON_COLUMN = "_reason"
IMAGE_COLUMN = "_image"

# Subsets of the customer schema for jobs that do not need the full row image.
ID_SCHEMA = StructType([CUSTOMER_SCHEMA["id"]])
VERSION_KEY_SCHEMA = StructType([CUSTOMER_SCHEMA[name] for name in VERSION_KEY])

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# Matches strings that from_json may have coerced from a JSON object, array, boolean or number.
_AMBIGUOUS_STRING_PATTERN = r'\A([\[{]|(true|false|"-?Infinity"|[-+.0-9eE]+)\z)'


def _build_framed_json_sql(prefix: str, suffix: str) -> str:
    """Build SQL that wraps the message as ``[text, {"checksum": ...}]`` with a prefix and suffix.

    Spark's parsers stop after one JSON value and ignore trailing content. The checksum detects
    this: it is the second element only if the text is exactly one value.
    """
    text = "try_validate_utf8(string(msg_value))"
    checksum = "string(xxhash64(msg_value))"
    return (
        f"""concat('{prefix}[', {text}, ',{{"checksum":', {checksum}, '}}]{suffix}')"""
    )


def _parse_fast_path(
    messages: DataFrame, schema: StructType, *, skip: bool
) -> DataFrame:
    """Add ``_regular``, a struct of the op, row image and source parsed with ``from_json``.

    It is null for irregular messages, and for all messages if ``skip`` is set.
    """
    image_ddl = StructType(
        [StructField(c.name, get_wire_type(c.dataType)) for c in schema]
    ).toDDL()
    source_ddl = "source struct<lsn bigint, ts_ms bigint, txId bigint>"
    if skip:
        null_struct = (
            f"CAST(NULL AS struct<op string, image struct<{image_ddl}>, {source_ddl}>)"
        )
        return messages.selectExpr("*", f"{null_struct} AS _regular")

    payload_ddl = f"struct<op string, before struct<{image_ddl}>, after struct<{image_ddl}>, {source_ddl}>"
    frame_ddl = f"rowtide_frame array<struct<payload {payload_ddl}, checksum bigint>>, mismatch string"
    typed = from_json(
        expr(_build_framed_json_sql('{"rowtide_frame":', "}")),
        frame_ddl,
        _STRICT_JSON_OPTIONS,
    )
    payload = "get(_typed.rowtide_frame, 0).payload"
    image = f"if({payload}.op = 'd', {payload}.before, {payload}.after)"
    string_columns = (
        column.name for column in schema if isinstance(column.dataType, StringType)
    )
    conditions = [
        "_typed.mismatch IS NULL",
        "get(_typed.rowtide_frame, 1).checksum = xxhash64(msg_value)",
        f"{payload}.op IN ('c', 'r', 'u', 'd')",
        *(
            f"{image}.`{name}` NOT RLIKE r'{_AMBIGUOUS_STRING_PATTERN}'"
            for name in string_columns
        ),
    ]
    regular_struct = (
        f"struct({payload}.op AS op, {image} AS image, {payload}.source AS source)"
    )
    regular_struct = expr(f"if({' AND '.join(conditions)}, {regular_struct}, NULL)")
    parsed = with_column_no_pushdown(messages, "_typed", typed)
    return with_column_no_pushdown(parsed, "_regular", regular_struct).drop("_typed")


def parse_envelopes(
    messages: DataFrame, schema: StructType = StructType(), *, every_image: bool = False
) -> DataFrame:
    """Parse and classify messages whose row images are expected to match ``schema``.

    `OP_COLUMN` is set for valid messages, and `REASON_COLUMN` for invalid ones: empty, bad_json,
    no_payload or unknown_op. `IMAGE_COLUMN` holds the row image as a variant for irregular
    messages, or for all messages if ``every_image`` is set. For duplicate JSON keys, the last
    value is used.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    variant = expr(
        f"if(_regular IS NULL, try_parse_json({_build_framed_json_sql('', '')}), NULL)"
    )

    def get_field_sql(path: str, sql_type: str = "variant") -> str:
        return f"try_variant_get(_exact, '${path}', '{sql_type}')"

    is_well_formed = (
        f"{get_field_sql('[1].checksum', 'bigint')} <=> xxhash64(msg_value)"
    )
    raw_op = get_field_sql("[0].payload.op", "string")
    op = f"if({raw_op} IN ('c', 'r', 'u', 'd') AND {is_well_formed}, {raw_op}, NULL)"
    reason = f"""CASE
        WHEN {OP_COLUMN} IS NOT NULL OR msg_value IS NULL THEN NULL
        WHEN length(msg_value) = 0 THEN 'empty'
        WHEN NOT {is_well_formed} THEN 'bad_json'
        WHEN {get_field_sql("[0].payload")} IS NULL THEN 'no_payload'
        ELSE 'unknown_op' END"""
    image = f"if({OP_COLUMN} = 'd', {get_field_sql('[0].payload.before')}, {get_field_sql('[0].payload.after')})"
    return (
        with_column_no_pushdown(
            _parse_fast_path(messages, schema, skip=every_image), "_exact", variant
        )
        .selectExpr("*", f"coalesce(_regular.op, {op}) AS {OP_COLUMN}")
        .selectExpr("*", f"{reason} AS {REASON_COLUMN}", f"{image} AS {IMAGE_COLUMN}")
    )


def decode_images(
    messages: DataFrame,
    schema: StructType = CUSTOMER_SCHEMA,
    reading: FieldDecoder = LENIENT_DECODER,
    *,
    every_image: bool = False,
) -> DataFrame:
    """Run `parse_envelopes`, add the ``schema`` columns and flag deletes in `DELETED_COLUMN`."""
    if conflicts := {name.lower() for name in schema.fieldNames()} & {
        *MESSAGE_SCHEMA.fieldNames()
    }:
        raise ValueError(f"messages already have the columns {sorted(conflicts)}")

    def extract_fields(image: Column) -> Column:
        return struct(
            *(
                reading.extract(member(image, c.name), c.dataType).alias(c.name)
                for c in schema
            )
        )

    wire_values = coalesce(
        col("_regular.image"), apply_without_codegen(col(IMAGE_COLUMN), extract_fields)
    )
    typed_columns = {
        c.name: reading.finish(expr(f"_wire.`{c.name}`"), c.dataType) for c in schema
    }
    parsed = parse_envelopes(messages, schema, every_image=every_image).withColumn(
        "_wire", wire_values
    )
    return parsed.withColumns(
        {**typed_columns, DELETED_COLUMN: expr(f"{OP_COLUMN} <=> 'd'")}
    )


def decode(
    messages: DataFrame,
    schema: StructType = CUSTOMER_SCHEMA,
    reading: FieldDecoder = LENIENT_DECODER,
    *,
    every_image: bool = False,
) -> DataFrame:
    """Return valid messages with row images as typed columns. Does not shuffle or deduplicate."""
    decoded = decode_images(
        drop_tombstones(messages), schema, reading, every_image=every_image
    )
    return decoded.filter(f"{OP_COLUMN} IS NOT NULL")


def get_source_integer(name: str) -> Column:
    """Return a parsed message's source ``lsn``, ``ts_ms`` or ``txId``, or null if not an integer."""
    variant = expr(f"try_variant_get(_exact, '$[0].payload.source.{name}', 'variant')")
    return coalesce(expr(f"_regular.source.{name}"), parse_strict_integer(variant))


def get_transaction_end_markers(messages: DataFrame) -> DataFrame:
    """Return the position, ``tx_id`` and ``event_count`` of each transaction END marker."""

    def get_payload_field(name: str) -> Column:
        return try_variant_get("_exact", f"$[0].payload.{name}", "variant")

    # Prefilter on the raw bytes: JSON can only encode END literally or with a Unicode escape.
    is_candidate = contains("msg_value", lit(b"END")) | contains(
        "msg_value", lit(b"\\u")
    )
    parsed = parse_envelopes(messages.filter(is_candidate), every_image=True)
    is_end = expr(f"NOT {REASON_COLUMN} <=> 'bad_json'") & (
        parse_strict_string(get_payload_field("status")) == "END"
    )
    marker_fields = struct(
        parse_strict_integer(get_payload_field("txId")).alias("tx_id"),
        parse_strict_integer(get_payload_field("event_count")).alias("event_count"),
    )
    markers = with_column_no_pushdown(parsed, "_mark", when(is_end, marker_fields))
    return markers.select(*POSITION_KEY, "_mark.*").dropna()


def row_kind() -> Column:
    """Map a valid message's op to INSERT, UPDATE_AFTER or DELETE."""
    return expr(
        f"CASE WHEN {OP_COLUMN} IN ('c', 'r') THEN 'INSERT' "
        f"WHEN {OP_COLUMN} = 'u' THEN 'UPDATE_AFTER' WHEN {OP_COLUMN} = 'd' THEN 'DELETE' END"
    )


def message_kind() -> Column:
    """Classify a parsed message as its `row_kind`, INVALID or TOMBSTONE."""
    invalid_kind = expr(f"if({REASON_COLUMN} IS NULL, NULL, 'INVALID')")
    return coalesce(invalid_kind, row_kind(), lit("TOMBSTONE"))


def drop_tombstones(messages: DataFrame) -> DataFrame:
    return messages.filter("msg_value IS NOT NULL")


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their original columns and a ``reason``."""
    return rejected(parse_envelopes(drop_tombstones(messages)))


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the distinct parsed messages with `REASON_COLUMN` set, in the quarantine schema."""
    invalid = parsed.filter(f"{REASON_COLUMN} IS NOT NULL")
    return invalid.selectExpr(
        *MESSAGE_SCHEMA.fieldNames(), f"{REASON_COLUMN} AS reason"
    ).distinct()


def changelog(messages: DataFrame) -> DataFrame:
    """Return one row per valid customer message: position, ``row_kind`` and values with defaults."""
    decoded = decode(messages).withColumn("row_kind", row_kind())
    return decoded.select(*POSITION_KEY, "row_kind", *CUSTOMER_COLUMNS).distinct()


def deduplicate_for_merge(decoded: DataFrame) -> DataFrame:
    """Return the latest change per target key for a merge. The input may contain duplicates."""
    changes = decoded.select(*POSITION_KEY, *CUSTOMER_COLUMNS, DELETED_COLUMN)
    return latest_per_key(changes, VERSION_KEY, POSITION_KEY)


def add_payload_wrapper(quarantined: DataFrame) -> DataFrame:
    """Add the missing payload wrapper to ``no_payload`` messages. Some may still be invalid."""
    wrapped = concat(lit(b'{"payload":'), "msg_value", lit(b"}"))
    return (
        quarantined.filter("reason = 'no_payload'")
        .withColumn("msg_value", wrapped)
        .drop("reason")
    )
