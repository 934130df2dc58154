"""Version and listing history of each job across all capture days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.operators.spells import build_presence_spells
from boardwatch.operators.summarize import fill_missing_dates, summarize
from boardwatch.operators.versions import build_versions, extend_versions
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.ledger import MarkerLedger
from boardwatch.sources.tables import JOB_FIELDS
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder


def job_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the SCD Type 2 table in `output`, which has one row per job version.

    Only unprocessed days are read, and they are merged in one pass. A late-arriving or corrected
    day triggers a rebuild from that day onward.
    """
    output = output or new_folder(spark, "version-history")
    board = Board(spark, data_dir)
    calendar = board.capture_days
    ledger = MarkerLedger(f"{output}/markers", board.table("capture_markers"), calendar)
    history = read_latest(spark, output)
    if history is None:
        history = build_versions(
            board.daily_jobs(*JOB_FIELDS), calendar, KEY, JOB_FIELDS
        )
    elif start := ledger.first_unsettled():
        recent_jobs = board.daily_jobs(*JOB_FIELDS, days=calendar.between(start, None))
        history = extend_versions(
            history, recent_jobs, start, calendar, KEY, JOB_FIELDS
        )
    else:
        return history
    history = write_version(history, output)
    ledger.settle()
    return history


def job_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's continuous listing periods, with the gap in days before each one."""
    board = Board(spark, data_dir)
    prev_removed_on = F.lag("removed_on").over(
        Window.partitionBy(*KEY).orderBy("spell_no")
    )
    periods = build_presence_spells(board.daily_jobs(), board.capture_days, KEY)
    return periods.withColumn("days_away", F.datediff("first_day", prev_removed_on))


def first_time_and_returning_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capture day's new jobs, split into first-time and returning jobs."""
    board = Board(spark, data_dir)
    last_seen = F.lag("snapshot_date").over(
        Window.partitionBy(*KEY).orderBy("snapshot_date")
    )
    new_jobs = (
        board.capture_days.attach(board.daily_jobs())
        .withColumn("last_seen", last_seen)
        .where("last_seen IS NULL OR last_seen < prev_date")
    )
    measures = {
        "first_time": F.expr("count_if(last_seen IS NULL)"),
        "returned": F.count("last_seen"),
        "avg_gap_days": F.expr("avg(datediff(snapshot_date, last_seen))"),
    }
    daily = summarize(new_jobs, ["snapshot_date"], measures)
    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_jobs = F.sum("first_time").over(Window.orderBy("snapshot_date"))
    gap_filled = fill_missing_dates(
        daily, board.capture_days, zero=["first_time", "returned"]
    )
    return gap_filled.withColumn("jobs_ever", cumulative_jobs)
