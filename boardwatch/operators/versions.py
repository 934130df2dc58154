"""SCD Type 2 history tables: one row per version of an item, with its validity date range.

`valid_to` is exclusive, and null for the current version. A version is closed when the item is
missing from a snapshot, even if it later reappears unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar, date_literal
from boardwatch.operators.diff import diff_history
from boardwatch.operators.joins import null_safe_join


def build_versions(
    snapshots: DataFrame, calendar: Calendar, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Build the version history over the dates in `calendar`, numbered from 1 per key."""
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    return (
        diff_history(snapshots, calendar, keys, fields)
        .select(
            *keys,
            F.count("after_row").over(window).cast("int").alias("version_no"),
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(window).alias("valid_to"),
            "after_row",
        )
        .where("after_row IS NOT NULL")
        .select(*keys, "version_no", "valid_from", "valid_to", "after_row.*")
    )


def extend_versions(
    history: DataFrame,
    snapshots: DataFrame,
    start: date,
    calendar: Calendar,
    keys: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Recompute `history` from `start` onward, using only the `snapshots` of those calendar dates.

    The result is equivalent to a full rebuild. Existing history from `start` onward is rolled back
    first, so dates can be reprocessed or arrive late. The versions valid just before `start` serve
    as the previous day's snapshot.
    """
    prev_day = start - timedelta(1)
    prior_versions = history.where(F.col("valid_from") < start)
    was_open = F.col("valid_to").isNull() | (F.col("valid_to") >= start)
    columns = ["snapshot_date", *keys, *fields]
    baseline = (
        prior_versions.where(was_open)
        .withColumn("snapshot_date", date_literal(prev_day))
        .select(columns)
    )
    new_snapshots = snapshots.where(F.col("snapshot_date") >= start).select(columns)
    days = calendar.between(start, None) | [prev_day]
    rebuilt = build_versions(baseline.union(new_snapshots), days, keys, fields)
    prior_stats = prior_versions.groupBy(*keys).agg(
        F.count_if(~was_open).cast("int").alias("_closed"),
        F.max("valid_from").alias("_since"),
    )
    adjustments = {
        "version_no": F.expr("version_no + coalesce(_closed, 0)"),
        "valid_from": F.expr(f"IF(valid_from = DATE'{prev_day}', _since, valid_from)"),
    }
    renumbered = null_safe_join(rebuilt, prior_stats, keys, "left").withColumns(
        adjustments
    )
    return prior_versions.where(~was_open).unionByName(
        renumbered.drop("_closed", "_since")
    )
