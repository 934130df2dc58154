"""End-to-end pipeline from captured pages to daily dashboard metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardwatch.days import Calendar
from boardwatch.operators.summarize import summarize
from boardwatch.plans.board import KEY, Board
from boardwatch.plans.daily.change_log import days_affected_by
from boardwatch.plans.daily.run import DailyConfig, DailyRun
from boardwatch.plans.dashboard.measures import build_measures
from boardwatch.plans.dashboard.serving import explode_dimensions
from boardwatch.plans.extraction.pages import DETAIL_SELECTORS
from boardwatch.sources.dated import completed_days, read_date_partitions, write_days
from boardwatch.sources.publish import publish_table
from boardwatch.sources.tables import JOB_FIELDS, JOB_SCHEMA, read_table_on
from boardwatch.sources.workspace import new_folder

DETAIL_CONFIG = DailyConfig(
    selectors={
        name: DETAIL_SELECTORS[name] for name in (*JOB_FIELDS, "tags", "description")
    },
    schema=f"{JOB_SCHEMA}, tags ARRAY<STRING>, description STRING",
)
PAGE_DIMENSIONS = ("title", "company", "location")


def pages_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    output: str | None = None,
    table: str = "daily_job_dashboard",
) -> DataFrame:
    """Run the daily job with all detail fields and publish daily aggregates as a catalog table.

    With `since`, earlier dates in `output` are left unchanged. Other dashboard jobs can use
    `<output>/board` as their `data_dir`.
    """
    run = DailyRun(
        spark, output or new_folder(spark, "pages-to-dashboard"), DETAIL_CONFIG
    )
    days = Board(spark, data_dir).marked_days.between(since, None)
    extracted_days = run.run_days(
        read_table_on(spark, data_dir, "job_pages", days), days
    )
    path = f"{run.output}/aggregates"
    all_days = run.stored_days()
    stale_days = days_affected_by(extracted_days, all_days) | (
        all_days - completed_days(spark, path)
    )
    metrics = _compute_daily_metrics(run, stale_days)
    write_days(metrics, path)
    return publish_table(
        read_date_partitions(spark, path, metrics.schema), table, run.output
    )


def _compute_daily_metrics(run: DailyRun, days: Calendar) -> DataFrame:
    join_keys = ["snapshot_date", *KEY]
    added = run.changes().where(days.holds()).selectExpr(*join_keys, "true AS is_new")
    exploded = explode_dimensions(
        run.snapshots(days).join(added, join_keys, "left"), PAGE_DIMENSIONS
    )
    aggs = build_measures("open_jobs", "new_jobs", "avg_salary")
    return summarize(exploded, ["snapshot_date", "dimension", "label"], aggs)
