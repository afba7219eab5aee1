"""Conversions between column values and the JSON fields of a row image.

The wire format encodes dates as epoch days and timestamps as epoch microseconds. Fields of unknown
type are ``VARIANT`` values, which distinguish a JSON null (variant null) from a missing field
(SQL null). Row images are decoded with either `STRICT_DECODER` or `LENIENT_DECODER`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    substring_index,
    timestamp_micros,
    try_element_at,
    try_to_binary,
    try_variant_get,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.times import (
    EPOCH,
    MICROS_PER_DAY,
    truncate_to_millis,
    from_micros,
    to_micros,
)

_MIN_EPOCH_DAY = (date.min - EPOCH.date()).days
_MAX_EPOCH_DAY = (date.max - EPOCH.date()).days
_INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Floating-point values that do not round-trip as JSON numbers are serialized as these strings.
_SPECIAL_FLOATS = ("NaN", "Infinity", "-Infinity", "-0.0")

_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_INTEGER_ENCODED_TYPES = (IntegralType, DateType, *_TIMESTAMP_TYPES)
_FLOAT_TYPES = (DoubleType, FloatType)
_PASSTHROUGH_TYPES = (StringType, BooleanType, BinaryType, DecimalType, *_FLOAT_TYPES)


def member(json: Column, name: str) -> Column:
    """Return the field ``name``, or null if it is missing or ``json`` is not an object."""
    return try_variant_get(json, f'$["{name}"]', "variant")


def members(json: Column) -> Column:
    """Return a map of field names to values, or null if ``json`` is not an object."""
    return _try_cast_variant(json, "map<string, variant>")


def json_type(json: Column) -> Column:
    """Return the JSON type (null, boolean, string, object, array, number); SQL null if missing."""
    # Any variant type not listed here is numeric.
    type_names = expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string', "
        "'OBJECT', 'object', 'ARRAY', 'array')"
    )
    type_name = try_element_at(
        type_names, substring_index(schema_of_variant(json), "<", 1)
    )
    return when(isnotnull(json), coalesce(type_name, lit("number")))


def _is_variant_type(json: Column, variant_type: str) -> Column:
    return schema_of_variant(json) == variant_type


def _try_cast_variant(json: Column, sql_type: str) -> Column:
    return try_variant_get(json, "$", sql_type)


def parse_strict_integer(json: Column) -> Column:
    """Parse a 64-bit JSON integer with no fraction or exponent. Other values become null."""
    return when(_is_variant_type(json, "BIGINT"), _try_cast_variant(json, "bigint"))


def parse_lenient_integer(json: Column) -> Column:
    """Coerce a number, integer string or boolean to an integer. Other values become null.

    Fractional numbers are truncated toward zero.
    """
    is_parseable = ~_is_variant_type(json, "STRING") | _try_cast_variant(
        json, "string"
    ).rlike(_INTEGER_PATTERN)
    # The double 2 ** 63 is out of range, but the cast would clamp it to the maximum bigint.
    is_overflow = _is_variant_type(json, "DOUBLE") & (
        _try_cast_variant(json, "double") >= 2.0**63
    )
    return when(is_parseable & ~is_overflow, _try_cast_variant(json, "bigint"))


def parse_strict_string(json: Column) -> Column:
    """Parse a JSON string. Other values become null."""
    return when(_is_variant_type(json, "STRING"), _try_cast_variant(json, "string"))


def parse_lenient_string(json: Column) -> Column:
    """Coerce a JSON string, number or boolean to a string. Other values become null."""
    variant_type = schema_of_variant(json)
    text = _try_cast_variant(json, "string")
    needs_decimal_suffix = variant_type.startswith("DECIMAL") & text.rlike(
        r"\A-?[0-9]{1,18}\z"
    )
    is_container = variant_type.contains("<")
    return when(needs_decimal_suffix, concat(text, lit(".0"))).when(~is_container, text)


def get_wire_type(data_type: DataType) -> DataType:
    """Return the type used to serialize values of ``data_type``."""
    if isinstance(data_type, _INTEGER_ENCODED_TYPES):
        return LongType()
    if isinstance(data_type, _PASSTHROUGH_TYPES):
        return data_type
    raise TypeError(f"row images cannot carry {data_type.simpleString()}")


def _to_wire(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DateType():
            return unix_date(value)
        case TimestampNTZType():
            return to_micros(value)
        case TimestampType():
            return unix_micros(value)
    return value.cast(get_wire_type(data_type).simpleString())


def _from_wire(wire: Column, data_type: DataType) -> Column:
    match data_type:
        case DateType():
            return date_from_unix_date(wire.cast("int"))
        case TimestampNTZType():
            return from_micros(wire)
        case TimestampType():
            return timestamp_micros(wire)
    return wire.cast(data_type.simpleString())


def _null_if_out_of_range(wire: Column, data_type: DataType) -> Column:
    """Return ``wire``, or null if out of range (years 1 to 9999 for dates and timestamps)."""
    if isinstance(data_type, (DateType, *_TIMESTAMP_TYPES)):
        units_per_day = 1 if isinstance(data_type, DateType) else MICROS_PER_DAY
        return when(
            wire.between(
                _MIN_EPOCH_DAY * units_per_day, (_MAX_EPOCH_DAY + 1) * units_per_day - 1
            ),
            wire,
        )
    return wire.try_cast(data_type.simpleString())


def _extract_strict(json: Column, data_type: DataType) -> Column:
    match get_wire_type(data_type):
        case LongType():
            return parse_strict_integer(json)
        case StringType():
            return parse_strict_string(json)
        case BooleanType():
            return when(
                _is_variant_type(json, "BOOLEAN"), _try_cast_variant(json, "boolean")
            )
        case BinaryType():
            return try_to_binary(parse_strict_string(json), lit("base64"))
    return when(
        ~_is_variant_type(json, "BOOLEAN"),
        _try_cast_variant(json, data_type.simpleString()),
    )


def _extract_lenient(json: Column, data_type: DataType) -> Column:
    match get_wire_type(data_type):
        case LongType():
            return parse_lenient_integer(json)
        case StringType():
            return when(
                ~is_variant_null(json), coalesce(parse_lenient_string(json), lit(""))
            )
    return _extract_strict(json, data_type)


def _decode_nullable(wire: Column, data_type: DataType) -> Column:
    return _from_wire(_null_if_out_of_range(wire, data_type), data_type)


def _decode_with_defaults(wire: Column, data_type: DataType) -> Column:
    defaults = {StringType(): "null", BinaryType(): b"", BooleanType(): False}
    filled = coalesce(
        _null_if_out_of_range(wire, data_type), lit(defaults.get(data_type, 0))
    )
    is_timestamp = isinstance(data_type, _TIMESTAMP_TYPES)
    return _from_wire(truncate_to_millis(filled) if is_timestamp else filled, data_type)


@dataclass(frozen=True)
class FieldDecoder:
    """Decodes a JSON field into a column value in two steps.

    ``extract`` converts the variant to its wire type (see `get_wire_type`), and ``finish`` converts
    the result to the column type.
    """

    extract: Callable[[Column, DataType], Column]
    finish: Callable[[Column, DataType], Column]


# Preserves source values exactly. Missing, null or wrongly typed fields decode to null.
STRICT_DECODER = FieldDecoder(_extract_strict, _decode_nullable)

# For tables whose columns are all non-nullable. Integers, dates and timestamps are parsed leniently
# and default to 0 (the Unix epoch), and timestamps are truncated to milliseconds. Strings decode to
# "null" for a JSON null, and to "" for a missing field, an object or an array.
LENIENT_DECODER = FieldDecoder(_extract_lenient, _decode_with_defaults)


def get_decode_error(json: Column, data_type: DataType) -> Column:
    """Return the reason `STRICT_DECODER` yields null: missing, null_value or wrong_type.

    Returns null if decoding succeeds. An integer that overflows its column is reported as missing.
    """
    is_missing = isnull(json)
    if isinstance(data_type, _INTEGER_ENCODED_TYPES):
        is_missing |= ~_is_variant_type(json, "STRING") & parse_lenient_string(
            json
        ).rlike(_INTEGER_PATTERN)
    reason = when(is_missing, "missing").when(is_variant_null(json), "null_value")
    value = _decode_nullable(_extract_strict(json, data_type), data_type)
    return when(isnull(value), reason.otherwise("wrong_type"))


def coerce_with_default(value: Column, data_type: DataType) -> Column:
    """Coerce a source value as `LENIENT_DECODER` would, without the JSON round trip."""
    return _decode_with_defaults(_to_wire(value, data_type), data_type)


def encode_json_field(value: Column, data_type: DataType) -> Column:
    """Encode a value for ``to_json`` so that it round-trips through `STRICT_DECODER`."""
    if isinstance(data_type, _FLOAT_TYPES):
        text = value.cast("string")
        is_special = text.isin(*_SPECIAL_FLOATS)
        return when(is_special, text.cast("variant")).otherwise(value.cast("variant"))
    return _to_wire(value, data_type)
