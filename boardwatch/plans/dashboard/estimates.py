"""Approximate metrics that accept a bounded error to avoid scanning or shuffling all history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import date_literal
from boardwatch.operators.bloom import (
    build_bloom_filter,
    filter_definitely_absent,
    extend_bloom_filter,
)
from boardwatch.operators.sketches import distinct_sketch, find_frequent_values
from boardwatch.operators.summarize import summarize
from boardwatch.plans.board import Board
from boardwatch.sources.tables import read_table
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate distinct jobs and companies per day, per week and overall from daily HLL sketches.

    With `since`, only captures on or after that date are read and merged into the sketches stored
    in `output`. Reprocessing a capture is idempotent.
    """
    output = output or new_folder(spark, "daily-sketches")
    sketch_aggs = {
        "jobs": distinct_sketch("job_key"),
        "companies": distinct_sketch("company"),
    }
    union_aggs = {name: F.hll_union_agg(name) for name in sketch_aggs}
    captures = read_table(spark, data_dir, "job_snapshots")
    stored_sketches = read_latest(spark, output) if since else None
    if stored_sketches is None:
        daily_sketches = summarize(captures, ["snapshot_date"], sketch_aggs)
    else:
        recent = captures.where(F.col("snapshot_date") >= since)
        combined = stored_sketches.unionByName(
            summarize(recent, ["snapshot_date"], sketch_aggs)
        )
        daily_sketches = summarize(combined, ["snapshot_date"], union_aggs)
    period_sketches = write_version(daily_sketches, output).selectExpr(
        *sketch_aggs,
        """stack(3, 'day', snapshot_date, 'week', trunc(snapshot_date, 'week'), 'all', NULL)
           AS (grain, period_start)""",
    )
    estimates = {name: F.hll_sketch_estimate(agg) for name, agg in union_aggs.items()}
    return summarize(period_sketches, ["grain", "period_start"], estimates)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate advertised salary quartiles by snapshot date and seniority."""
    salaries = (
        Board(spark, data_dir).daily_jobs("seniority", "salary").where("salary > 0")
    )
    quartiles = F.percentile_approx("salary", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    group_by = ["snapshot_date", "seniority"]
    return summarize(
        salaries, group_by, {"jobs": F.count("*"), "quartiles": quartiles}
    ).selectExpr(
        *group_by,
        "jobs",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the most frequently captured companies, titles and locations, with estimated counts."""
    captures = read_table(spark, data_dir, "job_snapshots")
    frequent = find_frequent_values(
        captures, ["company", "title", "location"], min_share, tolerance
    )
    return frequent.withColumnRenamed("estimate", "captures")


def approx_never_seen_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return open jobs that were never captured before, using a persisted Bloom filter.

    Previously seen jobs are never returned; false positives drop a few in ten thousand unseen jobs.
    With `since`, captures on or after that date are added to the filter in `output`, which grows
    as needed. Otherwise the filter is rebuilt.
    """
    output = output or new_folder(spark, "seen-jobs")
    board = Board(spark, data_dir)
    history = board.captures().where(
        F.col("snapshot_date") < date_literal(board.latest_day)
    )
    stored_filter = read_latest(spark, output) if since else None
    if stored_filter is None:
        key_count = history.agg(F.approx_count_distinct("job_key")).first()[0]
        bloom_filter = build_bloom_filter(history, "job_key", capacity=key_count)
    else:
        recent = history.where(F.col("snapshot_date") >= since)
        bloom_filter = extend_bloom_filter(stored_filter, recent, "job_key")
    open_jobs = board.open_jobs("page_id", "title", "company")
    return filter_definitely_absent(
        open_jobs, "job_key", write_version(bloom_filter, output)
    )
