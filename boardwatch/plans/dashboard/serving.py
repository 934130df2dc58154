"""Publish open jobs and their aggregates to the dashboard, and serve search queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import words
from boardwatch.operators.summarize import summarize, top_rows
from boardwatch.plans.board import Board
from boardwatch.plans.dashboard.measures import SALARY_RANGE, build_measures
from boardwatch.sources.publish import publish, publish_table
from boardwatch.sources.tables import JOB_FIELDS
from boardwatch.sources.versioned import write_version
from boardwatch.sources.workspace import new_folder

DIMENSIONS = ("title", "company", "location", "seniority", "job_type")
TITLE_WEIGHT = 3


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str = "job_dashboard",
    table: str | None = None,
) -> DataFrame:
    """Publish open and new job counts and salary metrics, per dimension value and in total.

    The result is published as the persistent catalog `table` if given, otherwise as `view`.
    """
    output = output or new_folder(spark, "dashboard")
    jobs = Board(spark, data_dir).open_jobs_flagged(*DIMENSIONS, "salary")
    # The placeholder guarantees a total row for an empty board without affecting any metric.
    placeholder = spark.sql("SELECT 'total' AS dimension")
    exploded = explode_dimensions(jobs, DIMENSIONS).unionByName(
        placeholder, allowMissingColumns=True
    )
    aggs = {
        "open_jobs": F.count("job_key"),
        **build_measures("new_jobs", "companies", *SALARY_RANGE),
    }
    metrics = summarize(exploded, ["dimension", "label"], aggs)
    return (
        publish_table(metrics, table, output)
        if table
        else publish(metrics, view, output)
    )


def explode_dimensions(jobs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot each job to one row per `dimension`, with its value as `label`, plus a total row."""
    stack_args = ", ".join(
        [*(f"'{name}', {name}" for name in dimensions), "'total', NULL"]
    )
    return jobs.selectExpr(
        "*", f"stack({len(dimensions) + 1}, {stack_args}) AS (dimension, label)"
    )


def publish_open_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    view: str = "open_jobs",
) -> DataFrame:
    """Publish the open jobs as a view and as Parquet, CSV and JSON, and read each `target` back."""
    output = output or new_folder(spark, "open-jobs")
    jobs = Board(spark, data_dir).open_jobs(*JOB_FIELDS, "description")
    stored = write_version(jobs, f"{output}/{view}.parquet")
    exports = {
        fmt: write_version(stored, f"{output}/{view}.{fmt}", fmt)
        for fmt in ("csv", "json")
    }
    targets = {"view": publish(stored, view), "parquet": stored, **exports}
    target_dfs = (
        df.selectExpr(f"'{name}' AS target", "*") for name, df in targets.items()
    )
    return reduce(DataFrame.union, target_dfs)


def search_open_jobs(
    spark: SparkSession,
    data_dir: str,
    query: str = "senior forecasting remote",
    top: int = 50,
) -> DataFrame:
    """Return the `top` open jobs by relevance to `query`, breaking ties by latest posting date.

    Each term scores `TITLE_WEIGHT` for a title match and 1 for a description match.
    """
    query_terms = words(F.lit(query))

    def count_matches(column: str) -> Column:
        return F.size(F.array_intersect(words(column), query_terms))

    score = TITLE_WEIGHT * count_matches("title") + count_matches("description")
    jobs = Board(spark, data_dir).open_jobs_flagged(
        "title", "posted_date", score.alias("score")
    )
    sort_order = [F.desc("score"), F.desc_nulls_last("posted_date"), "job_key"]
    return top_rows(jobs.where("score > 0"), top, sort_order).drop("posted_date")
