"""Job board trends over time.

All windows here run over data pre-aggregated by date, week or age, so their size scales with the
date range rather than the number of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import date_literal
from boardwatch.functions.text import tag_set
from boardwatch.functions.times import week_start
from boardwatch.operators.diff import ADDED, CHANGED, REMOVED, diff_history
from boardwatch.operators.spells import build_presence_spells
from boardwatch.operators.summarize import (
    count_kinds,
    daily_change_counts,
    fill_missing_dates,
    rank_by_count,
    summarize,
)
from boardwatch.plans.board import KEY, Board
from boardwatch.plans.dashboard.measures import VALID_SALARY
from boardwatch.sources.workspace import save


def new_jobs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new job counts, their 7-day moving average and its week-over-week ratio.

    The count is null where no diff is available: on the first capture day and on missing dates.
    """
    board = Board(spark, data_dir)
    days = board.capture_days
    added = diff_history(board.daily_jobs(), days, KEY, kinds=[ADDED])
    counts = daily_change_counts(added, days - [days.first], [ADDED])
    date_window = Window.orderBy("report_date")
    return (
        fill_missing_dates(counts, days.filled())
        .toDF("report_date", "new_jobs")
        .withColumn("avg_7d", F.avg("new_jobs").over(date_window.rowsBetween(-6, 0)))
        .withColumn(
            "week_ratio", F.try_divide("avg_7d", F.lag("avg_7d", 7).over(date_window))
        )
    )


def weekly_tag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill tag's share, change and rank among the jobs first seen each week."""
    jobs = Board(spark, data_dir).jobs_as_first_seen("tags")
    # Real tags are never empty, so an empty sentinel tag gives the weekly total in the same pass.
    tag = F.explode(F.array_append(tag_set("tags"), ""))
    job_tags = jobs.select(
        week_start("first_date").alias("week_start"), tag.alias("tag")
    )
    counts = save(summarize(job_tags, ["week_start", "tag"], {"jobs": F.count("*")}))
    # One row per week, which is safe to broadcast.
    weekly_totals = counts.where("tag = ''").selectExpr(
        "week_start",
        "jobs AS total",
        "week_start = min(week_start) OVER () AS is_first",
    )
    prev_week_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    tag_counts = counts.where("tag <> ''")
    return (
        rank_by_count(
            tag_counts, ["week_start"], "jobs", rank_as="demand_rank", spread_by="tag"
        )
        .withColumn("before", F.sum("jobs").over(prev_week_window))
        .join(F.broadcast(weekly_totals), "week_start")
        .selectExpr(
            "week_start",
            "tag",
            "jobs",
            "jobs / total AS share",
            "IF(is_first, NULL, jobs - coalesce(before, 0)) AS jobs_change",
            "demand_rank",
        )
    )


def company_hiring_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings opened, closed and still open at the end of each week, per company.

    A job that changes company counts as closed for the old company and opened for the new one.
    """
    board = Board(spark, data_dir)
    postings = board.daily_jobs("company").where("company IS NOT NULL")
    changes = diff_history(postings, board.capture_days, [*KEY, "company"])
    weekly_counts = summarize(
        changes.withColumn("week_start", week_start("snapshot_date")),
        ["company", "week_start"],
        count_kinds([ADDED, REMOVED]),
    ).withColumnsRenamed({ADDED: "opened", REMOVED: "closed"})
    running_window = Window.partitionBy("company").orderBy("week_start")
    return weekly_counts.withColumn(
        "open_at_end", F.expr("sum(opened - closed)").over(running_window)
    )


def weekly_salary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly salary revisions on open postings: raised, cut, disclosed or withdrawn.

    `avg_change` is the mean relative change and applies only to raises and cuts.
    """
    board = Board(spark, data_dir)
    jobs = board.daily_jobs(F.expr(f"{VALID_SALARY} AS pay"))
    revision_expr = """CASE WHEN before_row.pay IS NULL THEN 'disclosed'
                       WHEN after_row.pay IS NULL THEN 'withdrawn'
                       WHEN after_row.pay > before_row.pay THEN 'raised'
                       ELSE 'cut' END AS revision"""
    return (
        diff_history(jobs, board.capture_days, KEY, ["pay"], [CHANGED])
        .groupBy(week_start("snapshot_date").alias("week_start"), F.expr(revision_expr))
        .agg(
            F.count("*").alias("edits"),
            F.expr(
                "avg(double(after_row.pay) / double(before_row.pay) - 1) AS avg_change"
            ),
        )
    )


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how long postings stay listed, by job type.

    Jobs present on the first capture day are excluded because their start date is unknown.
    """
    board = Board(spark, data_dir)
    days = board.capture_days
    age_counts = (
        build_presence_spells(board.daily_jobs("job_type"), days, KEY)
        .where(
            (F.col("spell_no") == 1) & (F.col("first_day") > date_literal(days.first))
        )
        .withColumn(
            "age_days", F.expr("datediff(coalesce(removed_on, last_day), first_day)")
        )
        .groupBy("job_type", "age_days")
        .agg(F.count("*").alias("jobs"), F.count("removed_on").alias("removed"))
    )
    type_window = Window.partitionBy("job_type")
    survival_rate = F.expr("1 - removed / at_risk")
    return (
        age_counts.withColumn(
            "at_risk", F.sum("jobs").over(type_window.orderBy(F.desc("age_days")))
        )
        .selectExpr(
            "job_type", "age_days", "at_risk", "removed", "jobs - removed AS still_open"
        )
        .withColumn(
            "survival", F.product(survival_rate).over(type_window.orderBy("age_days"))
        )
    )


def discovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days between a job's posting date and its first capture.

    Jobs present on the first capture day are excluded because they could not be found earlier.
    """
    board = Board(spark, data_dir)
    days = board.capture_days
    bucket_expr = """CASE WHEN lag IS NULL THEN 'unknown'
                     WHEN lag < 0 THEN 'future'
                     WHEN lag <= 1 THEN CAST(lag AS STRING)
                     WHEN lag <= 3 THEN '2-3'
                     WHEN lag <= 7 THEN '4-7'
                     ELSE '8+' END AS lag_bucket"""
    return (
        board.jobs_as_first_seen("posted_date", days=days)
        .where(F.col("first_date") > date_literal(days.first))
        .withColumn("lag", F.datediff("first_date", "posted_date"))
        .groupBy(F.expr(bucket_expr))
        .agg(F.count("*").alias("jobs"))
        .withColumn("share", F.expr("jobs / sum(jobs) OVER ()"))
    )
