"""Track which capture markers have been processed for a stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from boardwatch.days import Calendar
from boardwatch.sources.versioned import read_latest, write_version


class MarkerLedger:
    """Checkpoint for finding the first date made stale by new, late-arriving or corrected data.

    Update the table first, then call `settle` to commit the checkpoint. A failure between the two
    steps only causes the next run to reprocess the same dates.
    """

    def __init__(self, root: str, markers: DataFrame, days: Calendar):
        self._root = root
        self._markers = markers.where(days.holds()).select("snapshot_date", "marker_id")

    def first_unsettled(self) -> date | None:
        """Return the earliest date whose markers differ from the checkpoint, or None."""
        checkpoint = read_latest(self._markers.sparkSession, self._root)
        if checkpoint is None:
            return Calendar.of(self._markers).first
        marker_counts = (
            self._markers.union(checkpoint).groupBy(checkpoint.columns).count()
        )
        return Calendar.of(marker_counts.where("count = 1")).first

    def settle(self) -> None:
        write_version(self._markers, self._root)
