"""Presence spells: runs of consecutive calendar dates containing an item (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar


def build_presence_spells(
    snapshots: DataFrame, calendar: Calendar, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and spell, using a single shuffle.

    `snapshots` must have one row per date and key. Each spell has a `spell_no` (starting at 1),
    `first_day`, `last_day` and `days_seen`. `removed_on` is the next date in `calendar`, or null
    if the spell is ongoing. All other columns take their value from the spell's first day.
    """
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    is_consecutive = F.lag("next_date").over(window).eqNullSafe(F.col("snapshot_date"))
    other_cols = [
        name for name in snapshots.columns if name not in ("snapshot_date", *keys)
    ]
    return (
        calendar.attach(snapshots)
        .withColumn("spell_no", F.count_if(~is_consecutive).over(window).cast("int"))
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count("*").cast("int").alias("days_seen"),
            F.max_by("next_date", "snapshot_date").alias("removed_on"),
            *(F.min_by(name, "snapshot_date").alias(name) for name in other_cols),
        )
    )
