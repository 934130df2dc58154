"""Write daily snapshots and diffs, and read a snapshot together with the previous one."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boardwatch.days import date_literal
from boardwatch.sources.dated import (
    DATE_COLUMN,
    completed_days,
    read_date_partitions,
    write_days,
)


class EmptySnapshotError(ValueError):
    """Raised when a snapshot has no rows, which usually means that its capture failed."""


class MissingSnapshotError(LookupError):
    """Raised when a snapshot partition is missing or incomplete."""


class SnapshotPair(NamedTuple):
    current: DataFrame
    previous: DataFrame
    prev_date: date | None


def write_snapshot(
    df: DataFrame, root: str, day: date, allow_empty: bool = False
) -> None:
    """Write `df` as the snapshot for `day`, overwriting any existing partition.

    An empty snapshot would report every item as removed. Unless `allow_empty` is set, empty input
    raises `EmptySnapshotError` and leaves the stored data unchanged.
    """
    dated_df = df.withColumn(DATE_COLUMN, date_literal(day))
    written_days = write_days(
        dated_df, root, even_if_empty=[day] if allow_empty else [], regroup=False
    )
    if not (written_days or allow_empty):
        raise EmptySnapshotError(f"the snapshot of {day} has no rows")


def read_snapshot_pair(
    spark: SparkSession, root: str, day: date, schema: StructType | str
) -> SnapshotPair:
    """Read the snapshot for `day` and the previous complete snapshot (empty if there is none)."""
    available_days = completed_days(spark, root)
    if day not in available_days:
        raise MissingSnapshotError(f"{root} holds no complete snapshot of {day}")
    prev_date = available_days.before(day)
    current, previous = (
        read_date_partitions(spark, root, schema, [d]) for d in (day, prev_date)
    )
    return SnapshotPair(current, previous, prev_date)


def record_changes(
    changes: DataFrame, root: str, day: date, prev_date: date | None
) -> None:
    """Overwrite the `day` partition with the changes since `prev_date`, even if there are none."""
    dated_df = changes.withColumns(
        {DATE_COLUMN: date_literal(day), "prev_date": date_literal(prev_date)}
    )
    write_days(dated_df, root, even_if_empty=[day], regroup=False)
