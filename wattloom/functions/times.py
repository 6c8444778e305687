"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    date_from_unix_date,
    get,
    lit,
    pmod,
    regexp_count,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

# Durations are integer microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_FULL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?(?:\.\d*)?"
_PARTIAL_TIMESTAMP_PATTERN = r"^\d{4}(?:-\d\d?(?:-\d\d?(?:[T ]\d\d?(?::\d\d?)?)?)?)?\z"
# Suffixes that complete a timestamp truncated after the year, month, day, hour or minute.
_TIMESTAMP_PADDING_SUFFIXES = [
    "-01-01T00:00:00",
    "-01T00:00:00",
    "T00:00:00",
    ":00:00",
    ":00",
]


def parse_time(text: Column, zone: str = "Z") -> Column:
    """Parse an ISO-like string to a timestamp, or null if invalid. Strings without an offset use ``zone``.

    Parsing uses Spark's cast. The patterns filter out input that it would misinterpret: a time-only
    string would get today's date, and six digits would be read as a year.
    """
    text = btrim(text, lit(" \t\r\n"))
    padding = get(lit(_TIMESTAMP_PADDING_SUFFIXES), regexp_count(text, lit("[-T :]")))
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN + r"\z"), concat(text, lit(zone)))
        .when(text.rlike(_FULL_TIMESTAMP_PATTERN + r"[^\d.]"), text)
        .when(text.rlike(_PARTIAL_TIMESTAMP_PATTERN), concat(text, padding, lit(zone)))
        .try_cast("timestamp")
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(period_micros)))


def hour_start(timestamp: Column | str) -> Column:
    return period_start(timestamp, HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(utc_day(timestamp)) >= 5


def hour_slot(timestamp: Column | str) -> Column:
    """Return the hour of the day, encoded as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour_of_day(timestamp) + when(is_weekend(timestamp), 24).otherwise(0)


def add_micros(timestamp: Column | str, duration: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
