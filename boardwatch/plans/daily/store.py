"""Store captured jobs as date-partitioned snapshots that serve as baselines for later diffs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import date_literal
from boardwatch.operators.dedupe import dedupe_wide_snapshot
from boardwatch.operators.summarize import fill_missing_dates, summarize
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.dated import completed_days, read_date_partitions, write_days
from boardwatch.sources.snapshots import read_snapshot_pair, write_snapshot
from boardwatch.sources.tables import JOB_FIELDS
from boardwatch.sources.workspace import new_folder

# Covers the first day, a normal day, and the days after a missed and an incomplete capture.
RUN_DATES = (date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 11), date(2024, 1, 25))


def write_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Write a snapshot for every completed day, and return each day's write status and statistics.

    Days without jobs are rejected unless `allow_empty` is set. The history is backfilled in one
    Spark job, then the last day is overwritten the same way a daily run would write it.
    """
    output = output or new_folder(spark, "snapshots")
    board = Board(spark, data_dir)
    days = board.completed_days
    columns = board.captures().drop("snapshot_date", *KEY).columns
    jobs = dedupe_wide_snapshot(
        board.captures(days).select("snapshot_date", *KEY, *columns), KEY
    )
    written = write_days(jobs, output, even_if_empty=days if allow_empty else ())
    if written:
        write_snapshot(board.jobs_on(written.last, *columns), output, written.last)
    measures = {
        "jobs": F.count("*"),
        "salary_sum": F.sum("salary"),
        "max_page_id": F.max("page_id"),
    }
    stats = summarize(
        read_date_partitions(spark, output, jobs.schema, written),
        ["snapshot_date"],
        measures,
    )
    status = F.when((days if allow_empty else written).holds(), "written").otherwise(
        "refused"
    )
    gap_filled = fill_missing_dates(stats, days, zero=["jobs"])
    return gap_filled.select("snapshot_date", status.alias("status"), *measures)


def read_snapshot_pairs(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = RUN_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write all captured days, then read the current and previous snapshots for each run date.

    Days without a marker are written but left incomplete, so they are never used as a baseline.
    """
    output = output or new_folder(spark, "snapshots")
    board = Board(spark, data_dir)
    jobs = board.daily_jobs("page_id", *JOB_FIELDS, days=board.snapshot_days)
    write_days(jobs, output, unfinished=board.snapshot_days - board.capture_days)

    def label_snapshot(
        snapshot: DataFrame, run_date: date | None, side: str
    ) -> DataFrame:
        labels = date_literal(run_date).alias("run_date"), F.lit(side).alias("side")
        return snapshot.select(*labels, "snapshot_date", "job_key", "page_id", "title")

    pairs = label_snapshot(
        read_date_partitions(spark, output, jobs.schema, []), None, ""
    )
    for day in completed_days(spark, output) & run_dates:
        current, previous, _ = read_snapshot_pair(spark, output, day, jobs.schema)
        pairs = pairs.union(label_snapshot(current, day, "current"))
        pairs = pairs.union(label_snapshot(previous, day, "previous"))
    return pairs
