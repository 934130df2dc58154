"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from `start` to `end`. Avoids `timestampdiff`, which applies DST."""
    return (end - start).cast("long")


def time_bucket(timestamp_col: str, interval: timedelta) -> Column:
    """Return the index of the time bucket of width `interval` that contains the timestamp."""
    origin = F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")
    return F.floor(
        seconds_between(origin, F.col(timestamp_col)) / interval.total_seconds()
    )
