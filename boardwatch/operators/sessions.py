"""Sessionize events by key using an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.functions.times import time_bucket


def merge_sessions(pieces: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge partial sessions (`first_seen`, `last_seen`, `sightings`) at most `gap` apart.

    Each input row is a single event or a previously computed session, so sessions can be built
    incrementally and a late-arriving event can merge two of them. Rows that start in the same time
    bucket of length `gap` always share a session and are pre-aggregated before the shuffle. The
    window therefore processes one row per bucket, regardless of how many events a key has.
    """

    def merge_intervals(df: DataFrame, group_id: Column) -> DataFrame:
        grouped = df.withColumn("_group", group_id).groupBy(*keys, "_group")
        return grouped.agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        ).drop("_group")

    window = Window.partitionBy(*keys).orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = merge_intervals(pieces, time_bucket("first_seen", gap))
    flagged = buckets.withColumn(
        "_starts", F.col("first_seen") > prev_max_end + F.lit(gap)
    )
    return merge_intervals(flagged, F.count_if("_starts").over(window))
