"""Durations and calendar buckets. Durations count elapsed time, not calendar boundaries crossed."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    months_between,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return _units_between(start, end, MICROS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return _units_between(start, end, MICROS_PER_SECOND)


def add_days(timestamp: Column | str, days: int) -> Column:
    """Add ``days`` 24-hour periods to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + days * MICROS_PER_DAY)


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate to the start date of the day, week (Monday), month, quarter or year."""
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from the month of ``start`` to the month of ``end``."""
    return months_between(
        period_start(end, "month"), period_start(start, "month")
    ).cast("long")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day``. Unlike a date, it allows predicate pushdown on timestamps."""
    return lit(datetime.combine(day, time.min, UTC))


def _units_between(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    return call_function("div", unix_micros(end) - unix_micros(start), lit(unit_micros))
