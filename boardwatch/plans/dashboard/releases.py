"""Serve open jobs under a stable table name, promoting only snapshots that pass a volume check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.bloom import split_by_membership
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.summarize import fill_missing_dates, summarize
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.dated import read_date_partitions, write_days
from boardwatch.sources.ledger import MarkerLedger
from boardwatch.sources.publish import register_external_table
from boardwatch.sources.tables import JOB_FIELDS, JOB_SCHEMA
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder, save

RELEASE_FIELDS = (*JOB_FIELDS, "seniority", "job_type", "tags", "description")
RELEASE_SCHEMA = f"""snapshot_date DATE, release_date DATE, job_key STRING, {JOB_SCHEMA},
    seniority STRING, job_type STRING, tags ARRAY<STRING>, description STRING, is_new BOOLEAN"""


def release_checked_snapshots(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.75,
    output: str | None = None,
    table: str = "live_jobs",
) -> DataFrame:
    """Validate and publish completed snapshots, and report the live release as of each date.

    A snapshot is rejected if it is empty or has less than `min_share` of the jobs in the previous
    non-empty snapshot. Releases are retained in `<output>/releases`, and `table` is repointed to
    the latest once it is written. Later runs reprocess only from the earliest new, late-arriving
    or corrected date.
    """
    output = output or new_folder(spark, "releases")
    board = Board(spark, data_dir)
    ledger = MarkerLedger(
        f"{output}/markers", board.table("capture_markers"), board.completed_days
    )
    start = ledger.first_unsettled() or date.max
    prev_candidates = read_latest(spark, f"{output}/offers")
    candidates = save(
        _validate_release_candidates(board, start, prev_candidates, min_share)
    )
    published = _get_published_dates(candidates)
    prev_published = _get_published_dates(prev_candidates)
    # A different `min_share` can also change the status of dates whose data is unchanged.
    start = min([start, *(published - prev_published), *(prev_published - published)])
    write_days(_build_release_rows(board, published, start), f"{output}/releases")
    releases = read_date_partitions(
        spark, f"{output}/releases", RELEASE_SCHEMA, published
    )
    if published:
        live_path = f"{output}/releases/snapshot_date={published.last}"
        register_external_table(
            spark, table, live_path, releases.drop("snapshot_date").schema
        )
    write_version(candidates, f"{output}/offers")
    ledger.settle()
    stats = releases.groupBy(F.col("snapshot_date").alias("live_date")).agg(
        F.count("*").alias("live_jobs"),
        F.count_if("is_new").alias("new_jobs"),
        F.sum("salary").alias("salary_sum"),
    )
    return candidates.join(stats, "live_date", "left").select(
        *candidates.columns, *stats.columns[1:]
    )


def _get_published_dates(offers: DataFrame | None) -> Calendar:
    return (
        Calendar()
        if offers is None
        else Calendar.of(offers.where("status = 'published'"))
    )


def _validate_release_candidates(
    board: Board, start: date, prev_candidates: DataFrame | None, min_share: float
) -> DataFrame:
    """Return each completed day's job count and status, recounting only from `start` onward."""
    days = board.completed_days.between(start, None)
    jobs = board.daily_jobs(days=days)
    counts = summarize(jobs, ["snapshot_date"], {"offered_jobs": F.count("*")})
    counts = fill_missing_dates(counts, days, zero=["offered_jobs"])
    if prev_candidates is not None:
        counts = (
            prev_candidates.where(F.col("snapshot_date") < start)
            .select(counts.columns)
            .union(counts)
        )
    # Unpartitioned windows are safe here because there is only one row per date.
    date_window = Window.orderBy("snapshot_date")
    job_count = F.col("offered_jobs")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_count = F.last(F.nullifzero(job_count), ignorenulls=True).over(
        preceding_window
    )
    is_valid = (job_count > 0) & (job_count >= min_share * F.zeroifnull(prev_count))
    return counts.withColumn("passes", is_valid).select(
        *counts.columns,
        F.expr("IF(passes, 'published', 'refused') AS status"),
        F.expr("max(IF(passes, snapshot_date, NULL))")
        .over(date_window)
        .alias("live_date"),
    )


def _build_release_rows(board: Board, published: Calendar, start: date) -> DataFrame:
    """Build release rows from `start` onward, using each previous release's keys to flag new jobs.

    Most jobs are neither new nor duplicated. The rest are identified by key alone, so only their
    full rows need to be sorted and joined.
    """
    days = published.between(start, None)
    keys = ["snapshot_date", *KEY]
    captures = board.captures(days).select(*keys, *RELEASE_FIELDS, "page_id")
    prev_captures = published.attach(
        board.captures(Calendar(map(published.before, days)))
    )
    new_or_duplicate = save(
        captures.selectExpr(*keys, "true AS is_current")
        .union(prev_captures.selectExpr("next_date", *KEY, "false"))
        .groupBy(*keys)
        .agg(
            F.count_if("is_current").alias("captures"),
            F.bool_and("is_current").alias("is_new"),
        )
        .where("is_new OR captures > 1")
        .drop("captures")
    )
    possible_matches, unmatched = split_by_membership(
        captures, F.xxhash64(*keys), new_or_duplicate.select(F.xxhash64(*keys))
    )
    # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions.
    flagged = dedupe_snapshot(possible_matches, KEY).join(
        new_or_duplicate.hint("merge"), keys, "left"
    )
    return flagged.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        *keys,
        *RELEASE_FIELDS,
        "snapshot_date AS release_date",
        "is_new IS TRUE AS is_new",
    )
