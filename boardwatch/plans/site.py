"""Site-specific HTML selectors and page completeness checks for the job board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.extract import Tag, extract_links
from boardwatch.operators.keys import assign_key
from boardwatch.sources.tables import JOB_FIELDS

FIELD_SELECTORS = {name: Tag(css_class=name) for name in JOB_FIELDS}
JOB_LINK = Tag("a", "job")
NEXT_LINK = Tag("a", "next", attribute="href")

# A page is complete only if it returned HTTP 200 and its HTML was not truncated.
IS_COMPLETE = "(http_status = 200 AND contains(html, '</html>'))"


def fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if the page is complete."""
    return F.expr(f"""CASE WHEN {IS_COMPLETE} THEN NULL
                 WHEN http_status IS NULL THEN 'no_answer'
                 WHEN http_status <> 200 THEN 'http_error'
                 ELSE 'cut_off' END""")


def complete_pages(fetches: DataFrame, *columns: str) -> DataFrame:
    """Filter to complete pages and select `columns` and `html` for extraction."""
    return fetches.where(IS_COMPLETE).select(*columns, "html")


def extract_listed_jobs(listing_pages: DataFrame, *columns: str) -> DataFrame:
    """Return `job_key` and the page's `columns` for each job link on a complete listing page."""
    links = extract_links(complete_pages(listing_pages, *columns, "url"), JOB_LINK)
    keyed_links, _ = assign_key(links, "link_url")
    return keyed_links.select(*columns, "job_key")
