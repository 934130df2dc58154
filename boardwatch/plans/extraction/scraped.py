"""Parse scraped text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import clean_text, empty_to_null
from boardwatch.functions.values import GROUPED_DIGITS, MONEY_TYPE, dollars, iso_date
from boardwatch.operators.conform import conform_to_schema
from boardwatch.sources.tables import JOB_SCHEMA, read_table

# Pay periods per year: 52 weeks of 40 hours, or 12 months.
HOURS_PER_YEAR = 2080
MONTHS_PER_YEAR = 12

_AMOUNT_PATTERN = rf"\$(?:{GROUPED_DIGITS}|[0-9]+)(?:\.[0-9]{{2}})?k?"
_SALARY_PATTERN = (
    rf"\A({_AMOUNT_PATTERN}(?:[-–]{_AMOUNT_PATTERN})?)(?:/(hour|month))?\z"
)


def conform_scraped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast scraped records. `bad_fields` counts invalid values that were set to null."""
    records = read_table(spark, data_dir, "scraped_jobs").drop("snapshot_date", "url")
    schema = f"{JOB_SCHEMA}, openings INT, tags ARRAY<STRING>"
    return conform_to_schema(
        records.distinct(), schema, {"salary": dollars}, count_bad_as="bad_fields"
    )


def parse_salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salary text such as "$90K-$105k" or "$55.29/hour" into annualized ranges."""
    records = read_table(spark, data_dir, "scraped_jobs").select("page_id", "salary")
    return parse_salary_range(records.distinct(), "salary")


def resolve_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve text such as "3 days ago" to absolute dates so it does not appear to change daily."""
    records = read_table(spark, data_dir, "scraped_jobs")
    raw_dates = records.select("page_id", "snapshot_date", "posted_date").distinct()
    return parse_posting_date(raw_dates, "posted_date", seen_on="snapshot_date").drop(
        "snapshot_date"
    )


def parse_salary_range(df: DataFrame, column: str) -> DataFrame:
    """Replace a salary text column with `status`, `pay_period`, `yearly_min` and `yearly_max`.

    Accepts a single dollar amount or a range, with K for thousands and an optional "/hour" or
    "/month" suffix. `status` is "parsed", "missing" for blank text or "unparsed" for anything else.
    """
    text = F.col(column)
    periods_per_year = F.expr(
        f"CASE period WHEN 'hour' THEN {HOURS_PER_YEAR} WHEN 'month' THEN {MONTHS_PER_YEAR}"
        " ELSE 1 END"
    )

    def annualize(amount: Column) -> Column:
        multiplier = F.when(amount.endswith("k"), 1000).otherwise(1)
        return (
            F.translate(amount, "$,k", "").try_cast(MONEY_TYPE)
            * (multiplier * periods_per_year)
        ).try_cast(MONEY_TYPE)

    amounts = empty_to_null(F.regexp_extract(text, _SALARY_PATTERN, 1))
    is_parsed = "forall(bounds, bound -> bound IS NOT NULL)"
    return (
        df.withColumn(column, F.lower(F.regexp_replace(text, r"(?U)\s+", "")))
        .withColumn("period", F.regexp_extract(text, _SALARY_PATTERN, 2))
        .withColumn("bounds", F.transform(F.split(amounts, "[-–]"), annualize))
        .selectExpr(
            "*",
            f"IF({is_parsed}, 'parsed', IF(`{column}` <> '', 'unparsed', 'missing')) AS status",
            f"IF({is_parsed}, IF(period = '', 'year', period), NULL) AS pay_period",
            f"IF({is_parsed}, array_min(bounds), NULL) AS yearly_min",
            f"IF({is_parsed}, array_max(bounds), NULL) AS yearly_max",
        )
        .drop(column, "period", "bounds")
    )


def parse_posting_date(df: DataFrame, column: str, seen_on: str) -> DataFrame:
    """Replace a date text column with `posted_on` and `kind`, resolving ages against `seen_on`.

    `kind` is "stated" for an ISO date, "relative" for an exact age, "at_latest" for an age in weeks
    or with a plus sign, "missing" for blank text and "unparsed" for anything else.
    """
    text = F.col(column)

    def extract_age(unit: str) -> Column:
        return F.regexp_substr(text, F.lit(rf"\A[0-9]{{1,3}}(?={unit} ago\z)")).cast(
            "int"
        )

    keyword_age = F.when(text == "today", 0).when(text == "yesterday", 1)
    parsed_cols = {
        "stated": iso_date(text),
        "age": F.coalesce(keyword_age, extract_age(" days?")),
        "least_age": F.coalesce(extract_age(" weeks?") * 7, extract_age(r"\+ days")),
    }
    return (
        df.withColumn(column, F.lower(clean_text(text)))
        .withColumns(parsed_cols)
        .selectExpr(
            "*",
            f"coalesce(stated, date_sub(`{seen_on}`, coalesce(age, least_age))) AS posted_on",
            f"""CASE WHEN `{column}` IS NULL THEN 'missing'
                     WHEN stated IS NOT NULL THEN 'stated'
                     WHEN age IS NOT NULL THEN 'relative'
                     WHEN least_age IS NOT NULL THEN 'at_latest'
                     ELSE 'unparsed' END AS kind""",
        )
        .drop(column, *parsed_cols)
    )
