"""Daily capture health metrics and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.extract import extract_fields
from boardwatch.operators.summarize import fill_missing_dates, summarize
from boardwatch.plans.board import Board
from boardwatch.plans.site import FIELD_SELECTORS, complete_pages, fetch_failure_reason
from boardwatch.sources.tables import read_table

MONITORED_FIELDS = ("title", "company", "location", "salary")


def capture_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch outcomes and completion markers per date, including dates with no fetches."""
    pages = read_table(spark, data_dir, "job_pages")
    fetches = pages.groupBy(
        "snapshot_date",
        "page_id",
        "fetched_at",
        fetch_failure_reason().alias("problem"),
    ).agg(F.count("*").alias("copies"))
    metrics = {
        "fetches": F.count("*"),
        "repeated_rows": F.expr("sum(copies - 1)"),
        "no_answer": F.expr("count_if(problem = 'no_answer')"),
        "http_errors": F.expr("count_if(problem = 'http_error')"),
        "complete_pages": F.expr("count_if(problem IS NULL)"),
        "cut_off": F.expr("count_if(problem = 'cut_off')"),
    }
    daily_stats = summarize(
        fetches, ["snapshot_date"], {**metrics, "last_fetch": F.max("fetched_at")}
    )
    marker_counts = summarize(
        read_table(spark, data_dir, "capture_markers"),
        ["snapshot_date"],
        {"markers": F.count("*")},
    )
    filled_stats = fill_missing_dates(
        daily_stats, Calendar.of(pages).filled(), zero=list(metrics)
    )
    return filled_stats.join(marker_counts, "snapshot_date", "left").fillna(
        {"markers": 0}
    )


def broken_capture_alerts(
    spark: SparkSession, data_dir: str, lookback: int = 7, threshold: float = 0.75
) -> DataFrame:
    """Flag days with a sudden drop in the job count or in a field's non-null count.

    An alert fires when a count falls below `threshold` times its median over the previous
    `lookback` capture days. The median keeps one failed capture from lowering the baseline.
    """
    board = Board(spark, data_dir)
    jobs = board.daily_jobs(
        *(F.isnotnull(name).alias(name) for name in MONITORED_FIELDS)
    )
    metrics = {
        "jobs": F.count("*"),
        **{name: F.count_if(name) for name in MONITORED_FIELDS},
    }
    daily_stats = summarize(jobs, ["snapshot_date"], metrics)
    lookback_window = (
        Window.partitionBy("metric").orderBy("snapshot_date").rowsBetween(-lookback, -1)
    )
    return (
        fill_missing_dates(daily_stats, board.capture_days, zero=list(metrics))
        .unpivot("snapshot_date", list(metrics), "metric", "observed")
        .withColumn("baseline", F.percentile("observed", 0.5).over(lookback_window))
        .withColumn(
            "alert", F.expr(f"coalesce(observed < {threshold} * baseline, false)")
        )
    )


def selector_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each day's complete pages on which each field was found.

    A drop in coverage while fetches succeed means that the site changed its markup or is serving
    bot challenges.
    """
    pages = complete_pages(
        read_table(spark, data_dir, "job_pages"), "snapshot_date", "page_id"
    )
    field_presence = extract_fields(pages, FIELD_SELECTORS).withColumns(
        {name: F.isnotnull(name) for name in FIELD_SELECTORS}
    )
    metrics = {
        "pages": F.count("*"),
        **{name: F.count_if(name) for name in FIELD_SELECTORS},
    }
    return (
        summarize(field_presence.distinct(), ["snapshot_date"], metrics)
        .unpivot(
            ["snapshot_date", "pages"], list(FIELD_SELECTORS), "field_name", "found"
        )
        .selectExpr(
            "snapshot_date", "field_name", "pages", "found", "found / pages AS share"
        )
    )
