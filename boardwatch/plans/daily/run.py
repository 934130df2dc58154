"""End-to-end daily pipeline, from captured pages to published counts.

A run writes the date-partitioned tables `quarantine`, `changes` and `counts` under its output
directory. The `board` subdirectory contains `job_snapshots` and `capture_markers` in the input
table layout, so it can be passed to the dashboard jobs as their `data_dir`.

Rerunning a date overwrites only that date's partitions. For a late-arriving or corrected date, the
next date's diff is also recomputed, so runs are idempotent and dates can be processed in any order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.functions.urls import canonical_url, is_web_url
from boardwatch.functions.values import dollars
from boardwatch.operators.conform import Format, conform_to_schema
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.diff import ADDED
from boardwatch.operators.extract import Selector, extract_fields
from boardwatch.operators.summarize import daily_change_counts
from boardwatch.plans.board import KEY, Board
from boardwatch.plans.daily.change_log import (
    days_affected_by,
    days_needed_for,
    flat_entries,
    irregular_days,
    log_schema,
    rewrite_log,
)
from boardwatch.plans.site import FIELD_SELECTORS, fetch_failure_reason
from boardwatch.sources.dated import completed_days, read_date_partitions, write_days
from boardwatch.sources.jdbc import replace_rows
from boardwatch.sources.publish import publish
from boardwatch.sources.snapshots import EmptySnapshotError
from boardwatch.sources.tables import JOB_SCHEMA
from boardwatch.sources.workspace import cached, new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyConfig:
    """Daily run settings: the fields to extract, their schema and the change types to log.

    If `database_url` is set, the logged changes are also loaded into `database_table`.
    `database_options` are Spark's JDBC options, such as user, password and driver.
    """

    selectors: Mapping[str, Selector] = field(default_factory=FIELD_SELECTORS.copy)
    schema: str = JOB_SCHEMA
    formats: Mapping[str, Format] = field(default_factory=lambda: {"salary": dollars})
    kinds: Sequence[str] = (ADDED,)
    counts_view: str = "daily_counts"
    database_url: str | None = None
    database_table: str = "job_changes"
    database_options: Mapping[str, str] | None = field(default=None, repr=False)


class DailyRun:
    """Run the daily pipeline and read its output tables."""

    def __init__(
        self, spark: SparkSession, output: str, config: DailyConfig | None = None
    ):
        self.spark = spark
        self.output = output
        self.config = config or DailyConfig()
        self.data_dir = f"{output}/board"
        self._snapshots = f"{self.data_dir}/job_snapshots.parquet"

    def run_day(self, pages: DataFrame, day: date, corrected: bool = True) -> None:
        """Run the pipeline for one date. Raise `EmptySnapshotError` if it has no valid pages."""
        if not self.run_days(pages, Calendar([day]), corrected):
            raise EmptySnapshotError(f"{day} has no usable pages")

    def run_days(
        self, pages: DataFrame, days: Calendar, corrected: bool = True
    ) -> Calendar:
        """Run the pipeline for several dates in one batch, and return those with valid pages.

        The diff of the day following each date is also recomputed. If the pages of fully processed
        dates cannot have changed, pass `corrected=False` to skip this for those dates.
        """
        processed = (
            () if corrected else completed_days(self.spark, f"{self.output}/counts")
        )
        written = self.extract(pages, days)
        if written:
            self.record(
                written | days_affected_by(written - processed, self.stored_days())
            )
        return written

    def extract(self, pages: DataFrame, days: Calendar) -> Calendar:
        """Write a snapshot for each of `days` that has valid pages, and return those days.

        Invalid pages are quarantined with a `reason`. The HTML is scanned only once.
        """
        with cached(self._records(pages.where(days.holds()))) as records:
            jobs = records.where("reason IS NULL").select(
                "snapshot_date", *KEY, "page_id", *self.config.selectors
            )
            written = write_days(dedupe_snapshot(jobs, KEY), self._snapshots)
            rejects = records.where("reason IS NOT NULL").drop(
                *KEY, *self.config.selectors
            )
            quarantine_days = write_days(
                rejects.distinct(), f"{self.output}/quarantine", written
            )
        if written:
            self._mark(written)
        for day in quarantine_days - written:
            log.warning("refused %s: none of its pages is usable", day)
        return written

    def record(self, days: Calendar) -> None:
        """Diff each of `days` against its previous snapshot, log the changes and publish counts."""
        calendar = self.stored_days()
        change_types = self.config.kinds
        snapshots = self.snapshots(days_needed_for(days, calendar)).drop("page_id")
        changes = rewrite_log(
            snapshots, calendar, days, f"{self.output}/changes", change_types
        )
        if url := self.config.database_url:
            table = self.config.database_table
            options = self.config.database_options
            replace_rows(flat_entries(changes), url, table, days, options)
        # Write the counts last, because their presence marks a day as fully processed.
        write_days(
            daily_change_counts(changes, days, change_types), f"{self.output}/counts"
        )
        publish(self.counts(), self.config.counts_view)

    def stored_days(self) -> Calendar:
        return completed_days(self.spark, self._snapshots)

    def snapshots(self, days: Calendar | None = None) -> DataFrame:
        schema = (
            f"snapshot_date DATE, job_key STRING, page_id BIGINT, {self.config.schema}"
        )
        return read_date_partitions(self.spark, self._snapshots, schema, days)

    def quarantine(self) -> DataFrame:
        schema = "snapshot_date DATE, page_id BIGINT, url STRING, http_status INT, reason STRING"
        return read_date_partitions(self.spark, f"{self.output}/quarantine", schema)

    def changes(self) -> DataFrame:
        return read_date_partitions(
            self.spark, f"{self.output}/changes", log_schema(self.config.schema)
        )

    def counts(self) -> DataFrame:
        counts_ddl = ", ".join(
            f"{change_type} BIGINT" for change_type in self.config.kinds
        )
        return read_date_partitions(
            self.spark, f"{self.output}/counts", f"snapshot_date DATE, {counts_ddl}"
        )

    def _mark(self, days: Calendar) -> None:
        """Write a new completion marker for each day so downstream jobs can detect rewrites."""
        markers = (
            days.frame(self.spark)
            .coalesce(1)
            .selectExpr(
                "xxhash64(snapshot_date, now()) AS marker_id",
                "snapshot_date",
                "concat('snapshot_date=', snapshot_date) AS path",
                "convert_timezone('UTC', localtimestamp()) AS landed_at",
            )
        )
        write_days(markers, f"{self.data_dir}/capture_markers.parquet", regroup=False)

    def _records(self, pages: DataFrame) -> DataFrame:
        url = F.col("url")
        reason = F.coalesce(fetch_failure_reason(), F.when(~is_web_url(url), "bad_url"))
        validated = (
            pages.select("snapshot_date", "page_id", "url", "http_status", "html")
            .withColumn("reason", reason)
            .withColumn("html", F.expr("IF(reason IS NULL, html, NULL)"))
        )
        extracted = extract_fields(validated, self.config.selectors)
        records = conform_to_schema(extracted, self.config.schema, self.config.formats)
        return records.withColumn(
            "job_key", F.when(F.isnull("reason"), canonical_url(url))
        )


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output: str | None = None,
    database_url: str | None = None,
    database_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the pipeline for `day`, or all days marked complete, and return the logged new jobs."""
    config = DailyConfig(database_url=database_url, database_options=database_options)
    run = DailyRun(spark, output or new_folder(spark, "daily-run"), config)
    board = Board(spark, data_dir)
    pages = board.table("job_pages")
    marked_days = board.marked_days
    if day is None:
        run.run_days(pages, marked_days)
    elif day in marked_days:
        _, corrected_days = irregular_days(board.table("capture_markers"), marked_days)
        run.run_day(pages, day, corrected=day in corrected_days)
    else:
        raise ValueError(f"the capture of {day} is not marked complete")
    return flat_entries(run.changes()).drop("change_type", "salary", "posted_date")


def daily_extract_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and write the snapshot for the latest day marked complete that has valid pages."""
    run = DailyRun(spark, output or new_folder(spark, "daily-extract"))
    board = Board(spark, data_dir)
    pages = board.table("job_pages")
    # Try the latest day first to avoid scanning the HTML of earlier days.
    for day in board.marked_days.found_in(pages):
        if written := run.extract(pages, Calendar([day])):
            return run.snapshots(written)
    return run.snapshots(Calendar())
