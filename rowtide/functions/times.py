"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` first convert the value to an instant,
which shifts times that fall in a daylight saving gap. These functions use offsets from the Unix
epoch instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_add,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a naive datetime."""
    if value.tzinfo:
        raise ValueError(f"expected a time without a zone, got {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def day(value: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{value.isoformat()}'")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, moment(EPOCH))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return call_function(
        "div", timestamp - moment(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def to_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(to_micros(timestamp), 1000)


def truncate_to_millis(micros: Column) -> Column:
    """Truncate microseconds toward zero to millisecond precision: -1500 becomes -1000."""
    return call_function("div", micros, lit(1000)) * 1000


def tumbling_window_index(timestamp: Column, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window containing ``timestamp``."""
    return floor_div(to_micros(timestamp), window_seconds * MICROS_PER_SECOND)


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return from_micros(
        tumbling_window_index(timestamp, window_seconds)
        * (window_seconds * MICROS_PER_SECOND)
    )


def format_timestamp(timestamp: Column, *, always_fraction: bool) -> Column:
    """Format a timestamp like ``2024-01-31 23:05:09.250000``.

    The fractional part is omitted for whole seconds unless ``always_fraction`` is set.
    """
    without_fraction = substring_index(timestamp.cast("string"), ".", 1)
    fraction = pmod(to_micros(timestamp), MICROS_PER_SECOND)
    with_fraction = concat(
        without_fraction, lit("."), lpad(fraction.cast("string"), 6, "0")
    )
    return (
        with_fraction
        if always_fraction
        else when(fraction == 0, without_fraction).otherwise(with_fraction)
    )
