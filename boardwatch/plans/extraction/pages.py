"""Extract records, links and keys from captured pages.

Rows are deduplicated after extraction, once the HTML has been reduced to the extracted fields.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.json_records import (
    is_json_object,
    json_number,
    json_string,
    parse_json_fields,
)
from boardwatch.functions.values import MONEY_TYPE, iso_date
from boardwatch.operators.extract import Pattern, Tag, extract_fields, extract_links
from boardwatch.operators.keys import assign_key
from boardwatch.plans.site import FIELD_SELECTORS, JOB_LINK, complete_pages
from boardwatch.sources.pages import archive_pages, read_pages
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import new_folder

DETAIL_SELECTORS = {
    **FIELD_SELECTORS,
    "description": Tag(css_class="description"),
    "tags": Tag("li", "tag", every=True),
    "apply_href": Tag("a", "apply", attribute="href"),
}

PATTERN_SELECTORS = {
    "job_ref": Pattern("Ref: ([A-Z]{2}-[0-9]+)"),
    "years_required": Pattern(r" ([0-9]{1,2})\+ years"),
    "page_lang": Pattern('<html lang="([a-z]+)"'),
    "amounts": Pattern(r"\$([0-9][0-9,]*)", every=True),
}

ARTICLE_SELECTORS = {
    "title": Tag("title"),
    "heading": Tag("h1"),
    "page_lang": Tag("html", attribute="lang"),
    "links": Tag("a", having="href", attribute="href", every=True),
}

EMBEDDED_JSON_SELECTOR = Tag("script", having="type=application/ld+json", code=True)
EMBEDDED_JSON_SCHEMA = """title VARIANT, employer STRUCT<name: VARIANT>, pay STRUCT<yearly: VARIANT>,
    posted VARIANT"""


def read_captured_pages(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 13),
    output: str | None = None,
) -> DataFrame:
    """Archive the pages as JSON Lines and as Parquet, and read one day back from each.

    The HTML is returned as a SHA-256 hash, which is used to verify that neither format altered it.
    """
    output = output or new_folder(spark, "page-archive")
    pages = read_table(spark, data_dir, "job_pages")

    def round_trip(fmt: str) -> DataFrame:
        archive_pages(pages, f"{output}/{fmt}", fmt)
        stored = read_pages(spark, f"{output}/{fmt}", day, fmt)
        return stored.selectExpr(
            f"'{fmt}' AS file_format", "*", "sha2(html, 256) AS html_sha256"
        )

    return reduce(DataFrame.union, map(round_trip, ("json", "parquet"))).drop("html")


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job links from complete listing pages and resolve them to absolute URLs."""
    pages = complete_pages(
        read_table(spark, data_dir, "listing_pages"), "page_id", "url"
    )
    return extract_links(pages, JOB_LINK).drop("url").distinct()


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record of text fields per complete detail page using tag and class selectors."""
    pages = complete_pages(read_table(spark, data_dir, "job_pages"), "page_id")
    return extract_fields(pages, DETAIL_SELECTORS).distinct()


def extract_pattern_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values with no dedicated HTML element from all fetched pages using regexes."""
    pages = read_table(spark, data_dir, "job_pages").select("page_id", "html")
    records = extract_fields(pages, PATTERN_SELECTORS)
    return records.withColumn(
        "years_required", F.col("years_required").cast("int")
    ).distinct()


def extract_embedded_job_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON-LD job data from detail pages. `status` is "parsed", "broken" or "absent"."""
    pages = complete_pages(read_table(spark, data_dir, "job_pages"), "page_id")
    raw_json = F.col("block")
    records = extract_fields(pages, {"block": EMBEDDED_JSON_SELECTOR}).withColumn(
        "record",
        F.when(
            is_json_object(raw_json), parse_json_fields(raw_json, EMBEDDED_JSON_SCHEMA)
        ),
    )
    return records.select(
        "page_id",
        F.expr(
            "IF(block IS NULL, 'absent', IF(record IS NULL, 'broken', 'parsed')) AS status"
        ),
        json_string(F.col("record.title")).alias("title"),
        json_string(F.col("record.employer.name")).alias("company"),
        json_number(F.col("record.pay.yearly"), MONEY_TYPE).alias("salary"),
        iso_date(json_string(F.col("record.posted"))).alias("posted_date"),
    ).distinct()


def extract_other_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, heading, language and link count from external pages, even if truncated."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    link_count = F.expr("CAST(coalesce(array_size(links), 0) AS BIGINT)")
    return extract_fields(pages, ARTICLE_SELECTORS).withColumn("links", link_count)


def assign_job_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each fetched page's `job_key` from its URL, or report the rejection reason."""
    pages = read_table(spark, data_dir, "job_pages").select("page_id", "url").distinct()
    keyed, rejected = assign_key(pages)
    return keyed.unionByName(rejected, allowMissingColumns=True).drop("url")
