"""Job counts and salary statistics by title, company, location and dashboard filter."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import fold_label
from boardwatch.operators.diff import find_new_items
from boardwatch.operators.joins import salted_join
from boardwatch.operators.percentiles import exact_percentiles
from boardwatch.operators.summarize import summarize, top_rows
from boardwatch.plans.board import KEY, Board
from boardwatch.plans.dashboard.measures import SALARY_RANGE, build_measures
from boardwatch.plans.identity.titles import GLOSSARY, group_title_variants

SALARY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Width in dollars, which limits each bucket to 100,000 distinct salaries.
SALARY_BUCKET_WIDTH = 1000


def new_jobs_by_title(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 8)
) -> DataFrame:
    """Count a capture day's new jobs and the companies posting them, by title."""
    board = Board(spark, data_dir, until=day)
    current = board.jobs_on(
        day if day == board.latest_day else None, "title", "company"
    )
    new_jobs = find_new_items(
        current, board.jobs_on(board.previous_day), KEY, null_keys=False
    )
    return summarize(
        new_jobs, ["title"], {"new_jobs": F.count("*"), **build_measures("companies")}
    )


def open_jobs_by_role(
    spark: SparkSession, data_dir: str, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Aggregate open and new job counts and salaries by role, grouping title variants together."""
    jobs = Board(spark, data_dir).open_jobs_flagged("title", "company", "salary")
    roles = group_title_variants(spark, data_dir, glossary).drop("jobs")
    enriched = salted_join(jobs, roles, ["title"], spread_by="job_key", how="left")
    measures = build_measures("open_jobs", "new_jobs", "companies", *SALARY_RANGE)
    return summarize(enriched, ["role"], measures)


def top_hiring_companies(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the `top` companies by open jobs, with sector, location count and salary stats."""
    board = Board(spark, data_dir)
    measures = build_measures("open_jobs", "locations", "salary_sum", *SALARY_RANGE)
    jobs = board.open_jobs("company", "location", "salary")
    top_companies = summarize(jobs, ["company"], measures, top)
    enriched = top_companies.join(board.table("companies"), "company", "left")
    return enriched.select("place", "company", "sector", *measures)


def top_titles_per_country(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each country's `top` titles by open jobs, with their share of the country total."""
    board = Board(spark, data_dir)
    title_counts = (
        board.open_jobs("location", fold_label("title").alias("title"))
        .join(board.table("places"), "location")
        .where("country IS NOT NULL AND title <> ''")
        .groupBy("country", "title")
        .agg(F.count("*").alias("jobs"))
    )
    totals = title_counts.groupBy("country").agg(F.sum("jobs").alias("total"))
    return (
        top_rows(title_counts, top, [F.desc("jobs"), "title"], within=["country"])
        .join(totals, "country")
        .selectExpr("country", "place", "title", "jobs", "jobs / total AS share")
    )


def jobs_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open and new jobs to each `geo_level`: world, region, country and location."""
    board = Board(spark, data_dir)
    levels = ["world_region", "country", "location"]
    measures = build_measures("open_jobs", "new_jobs", "companies")
    geo_level = """CASE WHEN grouping(world_region) = 1 THEN 'world'
                        WHEN grouping(country) = 1 THEN 'region'
                        WHEN grouping(location) = 1 THEN 'country'
                        ELSE 'location' END AS geo_level"""
    return (
        board.open_jobs_flagged("company", "location")
        .join(board.table("places"), "location", "left")
        .rollup(*map(F.col, levels))
        .agg(
            F.expr(geo_level),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("geo_level", *levels, *measures)
    )


def job_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily measures for every combination of the seniority, job type and sector filters.

    `rolled_up` is a bitmask of the unset filters: 4 for seniority, 2 for job type and 1 for sector.
    """
    board = Board(spark, data_dir)
    job_dims = ["snapshot_date", "seniority", "job_type"]
    measures = {"jobs": F.count("*"), **build_measures("with_salary", "salary_sum")}
    jobs = board.daily_jobs("seniority", "job_type", "company", "salary")
    # Pre-aggregate to reduce large employers to a few rows per day before joining `companies`,
    # and so that CUBE expands aggregated rows instead of individual jobs.
    by_company = summarize(jobs, [*job_dims, "company"], measures)
    enriched = by_company.join(board.table("companies"), "company", "left")
    cells = summarize(
        enriched, [*job_dims, "sector"], {name: F.sum(name) for name in measures}
    )
    return spark.sql(
        """
        SELECT snapshot_date, CAST(grouping_id() AS INT) AS rolled_up, seniority, job_type, sector,
               sum(jobs) AS jobs, sum(with_salary) AS with_salary,
               try_divide(CAST(sum(salary_sum) AS DOUBLE), sum(with_salary)) AS avg_salary
        FROM {cells}
        GROUP BY snapshot_date, CUBE (seniority, job_type, sector)
        """,
        cells=cells,
    )


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles by country and seniority.

    Uses the latest record of every job ever captured.
    """
    board = Board(spark, data_dir)
    with_salary = board.jobs_as_last_seen("location", "seniority", "salary").where(
        "salary > 0"
    )
    enriched = with_salary.join(board.table("places"), "location", "left")
    group_cols = ["country", "seniority"]
    return exact_percentiles(
        enriched,
        group_cols,
        "salary",
        SALARY_QUANTILES,
        SALARY_BUCKET_WIDTH,
        count_as="jobs",
    )
