"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

# Durations in microseconds, the unit used for event times.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_compact_date(text: Column) -> Column:
    """Parse ``yyyyMMdd``, returning null unless the input is a valid eight-digit date."""
    # Casting is faster than parsing with a format and is unaffected by the session's parser policy.
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def whole_second_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, truncating toward zero to whole seconds."""
    return timestamp_micros(micros - micros % MICROS_PER_SECOND)


def period_number(value: Column, period_length: int) -> Column:
    """Return the index of the period containing ``value``. Handles negative values."""
    return call_function(
        "div", value - pmod(value, lit(period_length)), lit(period_length)
    )


def period_start(value: Column, period_length: int) -> Column:
    """Return the start of the period containing ``value``. Handles negative values."""
    return value - pmod(value, lit(period_length))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        period_number(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))
