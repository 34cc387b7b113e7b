"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
    window,
)

from lakepost.errors import require_positive

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start``, floored to whole milliseconds."""
    return floor_div(micros_between(start, end), 1000)


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp. Inverse of :func:`to_micros`."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def window_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the epoch-aligned tumbling window start. Spark drops rows with a null timestamp."""
    require_positive(window_microseconds=duration_to_micros(duration))
    return window(timestamp, f"{duration_to_micros(duration)} microseconds")["start"]


def timestamp_from_digits(date: Column, time: Column) -> Column:
    """Build a timestamp from yyyymmdd and hhmmss integers, or null if either is invalid."""
    year = floor_div(date, 10000)
    month = floor_div(date, 100) % 100
    day = date % 100
    hour = floor_div(time, 10000)
    minute = floor_div(time, 100) % 100
    second = time % 100
    parts = [part.cast("int") for part in (year, month, day, hour, minute, second)]
    in_range = date.between(10101, 99991231) & time.between(0, 235959) & (second < 60)
    return when(in_range, try_make_timestamp_ntz(*parts))
