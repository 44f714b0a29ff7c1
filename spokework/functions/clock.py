"""Wall-clock arithmetic on timezone-naive timestamps.

Trip times have no time zone and every day has 24 hours. Spark's `date_trunc`, `timestampdiff`
and `unix_timestamp` use the session time zone and shift times around daylight-saving transitions,
so the operators use these expressions instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    weekday,
)

# Slot widths in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
SATURDAY = 5

# Midnight on a Monday, so an hour index modulo 24 or 168 is the hour of the day or of the week.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(value: str | date | datetime) -> Column:
    """Create a `timestamp_ntz` literal from an ISO date or datetime."""
    return lit(str(value)).cast("timestamp_ntz")


def slot_number(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the time slot of width `slot_seconds` that contains `timestamp`."""
    seconds = (_column(timestamp) - expr(_ORIGIN)).cast("long")
    return call_function("div", seconds, lit(slot_seconds))


def slot_start(slot_index: Column | str, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot; the inverse of `slot_number`."""
    return expr(_ORIGIN) + expr(f"INTERVAL '{slot_seconds}' SECOND") * _column(
        slot_index
    )


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (_column(end) - _column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as a double, including fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert `timestamp` to integer microseconds, preserving ordering and exact differences."""
    return (_exact_seconds(expr(_ORIGIN), timestamp) * 1_000_000).cast("long")


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether `timestamp` falls on a Saturday or Sunday."""
    return weekday(timestamp) >= SATURDAY


def explode_hours(num_hours: int = HOURS_PER_DAY) -> Column:
    """Generate one row for each hour from 0 to `num_hours - 1`."""
    return explode(sequence(lit(0), lit(num_hours - 1)))
