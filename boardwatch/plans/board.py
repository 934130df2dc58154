"""Job board definitions and views shared by all Spark jobs.

A *job* is a non-null `job_key`; duplicates within a day resolve to the highest `page_id`.
A *capture day* is a date with both rows and a completion marker.
The *open jobs* are those present on the latest capture day.
A job is *new* if it was absent on the previous capture day, even if it had been seen before.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.bloom import split_by_membership
from boardwatch.operators.dedupe import dedupe_snapshot, last_rows
from boardwatch.operators.diff import flag_new_items
from boardwatch.operators.summarize import summarize
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import save

KEY = ("job_key",)


class Board:
    """Access to the input tables under `data_dir` and their commonly used views.

    Methods accept `columns` as names or aliased expressions. These are projected before the
    deduplication shuffle, so unused columns are neither read nor shuffled. If `until` is set,
    later completion markers are ignored, giving the board as of that date.
    """

    def __init__(self, spark: SparkSession, data_dir: str, until: date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.until = until
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return an input table. Files are listed once, so all steps read the same files."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @cached_property
    def marked_days(self) -> Calendar:
        """The dates with a capture completion marker."""
        # There is about one marker per day, so a single task is faster than a shuffle.
        return Calendar.of(self.table("capture_markers").coalesce(1)).between(
            None, self.until
        )

    @cached_property
    def snapshot_days(self) -> Calendar:
        """The dates with snapshot rows, including incomplete captures with no marker."""
        return Calendar.of(self.table("job_snapshots"))

    @property
    def capture_days(self) -> Calendar:
        return self.marked_days & self.snapshot_days

    @property
    def completed_days(self) -> Calendar:
        """The marked dates within the snapshot date range, including those without rows."""
        days = self.snapshot_days
        return self.marked_days.between(days.first, days.last) if days else days

    @cached_property
    def _last_two_days(self) -> tuple[date | None, date | None]:
        days_desc = self.marked_days.found_in(self.table("job_snapshots"))
        return next(days_desc, None), next(days_desc, None)

    @property
    def latest_day(self) -> date | None:
        return self._last_two_days[0]

    @property
    def previous_day(self) -> date | None:
        return self._last_two_days[1]

    def captures(self, days: Calendar | None = None) -> DataFrame:
        """Return captured rows with a non-null key for `days` (default: all dates)."""
        valid_rows = self.table("job_snapshots").where("job_key IS NOT NULL")
        return valid_rows if days is None else valid_rows.where(days.holds())

    def daily_jobs(
        self, *columns: Column | str, days: Calendar | None = None
    ) -> DataFrame:
        """Return one row per `snapshot_date` and job for `days` (default: all capture days)."""
        captures = self.captures(self.capture_days if days is None else days)
        projected = captures.select(
            "snapshot_date", *KEY, *columns, F.expr("page_id AS _page")
        )
        return dedupe_snapshot(projected, KEY, ["_page"]).drop("_page")

    def jobs_on(self, day: date | None, *columns: Column | str) -> DataFrame:
        """Return one row per job on `day`, or no rows if `day` is None or has no data."""
        projected = self.captures(Calendar([day])).select(
            *KEY, *columns, F.expr("page_id AS _page")
        )
        return last_rows(projected, KEY, ["_page"]).drop("_page")

    def open_jobs(self, *columns: Column | str) -> DataFrame:
        return self.jobs_on(self.latest_day, *columns)

    def open_jobs_flagged(self, *columns: Column | str) -> DataFrame:
        """Return the open jobs with an `is_new` flag."""
        previous = self.jobs_on(self.previous_day)
        return flag_new_items(self.open_jobs(*columns), previous, KEY, null_keys=False)

    def jobs_as_first_seen(
        self, *columns: Column | str, days: Calendar | None = None, **measures: Column
    ) -> DataFrame:
        """Return each job captured on `days` (default: all dates) as of its `first_date`.

        Includes `last_date` and any additional `measures` aggregated over the job's rows. Dates
        are computed first, so `columns` are sorted and shuffled for about one row per job rather
        than its full history.
        """
        projected = self.captures(days).select(
            *KEY, "snapshot_date", "page_id", *columns
        )
        measures = {"last_date": F.max("snapshot_date"), **measures}
        job_stats = save(
            summarize(
                projected, KEY, {"snapshot_date": F.min("snapshot_date"), **measures}
            )
        )
        key_date_hash = F.xxhash64(*KEY, "snapshot_date")
        candidates, _ = split_by_membership(
            projected, key_date_hash, job_stats.select(key_date_hash)
        )
        first_rows = last_rows(
            candidates, KEY, [F.expr("-unix_date(snapshot_date)"), "page_id"]
        )
        # Force a sort-merge join: the stored keys compress so well that Spark would otherwise
        # broadcast millions of them.
        jobs = first_rows.join(job_stats.drop("snapshot_date").hint("merge"), list(KEY))
        return jobs.withColumnRenamed("snapshot_date", "first_date").drop("page_id")

    def jobs_as_last_seen(self, *columns: Column | str) -> DataFrame:
        """Return the latest record for every job ever captured, ignoring completion markers."""
        order_by = ["snapshot_date", "page_id"]
        return last_rows(
            self.captures().select(*KEY, *order_by, *columns), KEY, order_by
        ).drop(*order_by)
