"""Date and time arithmetic on timestamps without a time zone."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    dayofmonth,
    greatest,
    isnotnull,
    lit,
    month,
    trunc,
    when,
    year,
)

from martwright.functions.columns import ColumnOrName, column


def timestamp_ntz_literal(value: date | None) -> Column:
    """Create a `timestamp_ntz` literal. Plain `F.lit` would interpret a datetime in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def day_of(time: ColumnOrName) -> Column:
    return column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate `time` to the first day of the month."""
    return trunc(day_of(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    day = day_of(time)
    return year(day) * 12 + month(day)


def month_label(time: ColumnOrName) -> Column:
    return date_format(day_of(time), "yyyy-MM")


def date_key(time: ColumnOrName) -> Column:
    """Return the date dimension key, an integer in yyyymmdd format."""
    day = day_of(time)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds with microsecond precision, negative if `end` is before `start`."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def _count_whole_steps(interval: Column, step: timedelta) -> Column:
    """Divide `interval` by `step`, truncating toward zero."""
    return call_function("div", interval, lit(step))


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta, places: int
) -> Column:
    """Return the time from `start` to `end` in `unit`s, rounded half away from zero to `places` decimal places."""
    # One extra digit is enough to round correctly, and integer division is much cheaper than decimal division.
    scaled_duration = _count_whole_steps(
        column(end) - column(start), unit / 10 ** (places + 1)
    )
    return (scaled_duration.cast("decimal(13,0)") * Decimal(10) ** -(places + 1)).cast(
        f"decimal(12,{places})"
    )


def tick_index(time: ColumnOrName, origin: Column, step: timedelta) -> Column:
    """Return the 1-based interval index of `time`: the smallest n >= 1 such that time <= origin + n * step."""
    elapsed_steps = _count_whole_steps(
        column(time) - origin - lit(timedelta.resolution), step
    )
    return when(elapsed_steps < 0, 1).otherwise(elapsed_steps + 1).cast("int")


def within(time: ColumnOrName, start: date, end: date) -> Column:
    """Check whether start < time <= end. The interval is half-open so that adjacent windows do not overlap."""
    return (column(time) > timestamp_ntz_literal(start)) & (
        column(time) <= timestamp_ntz_literal(end)
    )


def clamp_to_lower_bounds(time: ColumnOrName, *bounds: ColumnOrName) -> Column:
    """Return the latest of `time` and the non-null `bounds`, or null if `time` is null."""
    return when(isnotnull(time), greatest(time, *bounds)) if bounds else column(time)
