"""Calendar parts and durations of zone-less timestamps, as stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month(c: Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(c, "yyyy-MM")


def hour(c: Column) -> Column:
    return F.hour(c).cast("int")


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def elapsed_seconds(start: Column, end: Column) -> Column:
    return elapsed_micros(start, end).cast("double") / 1e6


def elapsed_hours(start: Column, end: Column) -> Column:
    return elapsed_micros(start, end).cast("double") / 3.6e9


def elapsed_floor_days(start: Column, end: Column) -> Column:
    """Whole days, floored: one hour early is -1, not 0."""
    return F.floor(elapsed_micros(start, end).cast("double") / 8.64e10).cast("long")


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def before_day_end(c: Column, day: str | dt.date) -> Column:
    """Rows strictly before the midnight that ends ``day``."""
    end = (as_date(day) + dt.timedelta(days=1)).isoformat() + " 00:00:00"
    return c < F.lit(end).cast("timestamp_ntz")


def within_day(c: Column, day: str | dt.date) -> Column:
    """Rows at or after ``day`` 00:00 and before the next midnight."""
    start = as_date(day).isoformat() + " 00:00:00"
    return (c >= F.lit(start).cast("timestamp_ntz")) & before_day_end(c, day)
