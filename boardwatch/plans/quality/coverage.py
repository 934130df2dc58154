"""Capture coverage checks for listing pages and job detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import Calendar, date_literal
from boardwatch.functions.urls import resolve_url
from boardwatch.operators.chains import count_visited, follow_chains
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.diff import REMOVED, diff_history
from boardwatch.operators.extract import extract_fields
from boardwatch.operators.keys import assign_key
from boardwatch.plans.board import KEY
from boardwatch.plans.site import (
    FIELD_SELECTORS,
    IS_COMPLETE,
    NEXT_LINK,
    complete_pages,
    extract_listed_jobs,
)
from boardwatch.sources.dated import write_date_partitions
from boardwatch.sources.formats import write_files
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import new_folder, save


def available_jobs_with_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the jobs found on each day's listing or detail pages, partitioned by date.

    `status` is "complete", "no_details" or "not_listed"; `listings` counts the listing pages
    that link to the job.
    """
    join_keys = ["snapshot_date", *KEY]
    listed_jobs = (
        extract_listed_jobs(
            read_table(spark, data_dir, "listing_pages"), "snapshot_date", "page_id"
        )
        .groupBy(join_keys)
        .agg(F.count_distinct("page_id").alias("listings"))
    )
    fetches = read_table(spark, data_dir, "job_pages")
    pages = complete_pages(fetches, "snapshot_date", "page_id", "url")
    details, _ = assign_key(extract_fields(pages, {"title": FIELD_SELECTORS["title"]}))
    jobs = listed_jobs.join(
        dedupe_snapshot(details.drop("url"), KEY), join_keys, "full"
    ).selectExpr(
        *join_keys,
        """CASE WHEN page_id IS NULL THEN 'no_details'
                WHEN listings IS NULL THEN 'not_listed'
                ELSE 'complete' END AS status""",
        "coalesce(listings, 0) AS listings",
        "page_id",
        "title",
    )
    return write_date_partitions(jobs, output or new_folder(spark, "available-jobs"))


def resume_fetch_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write jobs listed on the latest date without a complete detail page to `<output>/queue`.

    `attempts` counts that day's failed fetches, and `last_good_date` is the date of the last
    successful fetch.
    """
    listings = read_table(spark, data_dir, "listing_pages")
    latest_date = date_literal(Calendar.of(listings).last)
    is_latest_date = F.col("snapshot_date") == latest_date
    listed_jobs = extract_listed_jobs(listings.where(is_latest_date)).distinct()
    fetches, _ = assign_key(read_table(spark, data_dir, "job_pages"))
    fetch_history = (
        fetches.where(F.col("snapshot_date") <= latest_date)
        .groupBy(*KEY)
        .agg(
            F.count_distinct(F.when(is_latest_date, F.col("page_id"))).alias(
                "attempts"
            ),
            F.expr(f"max(IF({IS_COMPLETE}, snapshot_date, NULL)) AS last_good_date"),
        )
    )
    queue = (
        listed_jobs.join(fetch_history, list(KEY), "left")
        .where(~F.col("last_good_date").eqNullSafe(latest_date))
        .fillna({"attempts": 0})
    )
    return write_files(queue, output or new_folder(spark, "fetch-queue"), "queue")


def doubtful_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that the daily run reports as removed but that were still listed that day.

    Their detail page fetch failed or was never attempted. `attempts` counts that day's fetches,
    and `last_status` is the HTTP status of the last attempt.
    """
    fetches, _ = assign_key(read_table(spark, data_dir, "job_pages"))
    join_keys = ["snapshot_date", *KEY]
    fetch_stats = save(
        fetches.groupBy(join_keys).agg(
            F.count_distinct("page_id").alias("attempts"),
            F.max_by("http_status", "page_id").alias("last_status"),
            F.expr(f"bool_or({IS_COMPLETE}) AS captured"),
        )
    )
    captured_jobs = fetch_stats.where("captured")
    days = Calendar.of(captured_jobs) & Calendar.of(
        read_table(spark, data_dir, "capture_markers")
    )
    listings = read_table(spark, data_dir, "listing_pages").where(days.holds())
    return (
        diff_history(captured_jobs, days, KEY, kinds=[REMOVED])
        .join(
            extract_listed_jobs(listings, "snapshot_date").distinct(),
            join_keys,
            "left_semi",
        )
        .join(fetch_stats, join_keys, "left")
        .selectExpr(*join_keys, "coalesce(attempts, 0) AS attempts", "last_status")
    )


def listing_pagination_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination from its first page to check that it was fully captured.

    `outcome` is "complete", "loop", or "broken" at `missing_url`. A job's absence from a listing
    is reliable only if the pagination is not broken.
    """
    fetches = read_table(spark, data_dir, "listing_pages")
    date_key = ["snapshot_date"]
    pages = extract_fields(
        complete_pages(fetches, *date_key, "url", "page_id"), {"href": NEXT_LINK}
    )
    resolved = pages.withColumn("href", resolve_url(F.col("url"), F.col("href")))
    edges = save(
        dedupe_snapshot(resolved, ["url"]).selectExpr(
            *date_key, "url AS node", "href AS target"
        )
    )
    traversals = count_visited(edges, follow_chains(edges, date_key), date_key)
    start_nodes = (
        fetches.where("NOT contains(url, '?')")
        .selectExpr(*date_key, "url AS node")
        .distinct()
    )
    return start_nodes.join(traversals, [*date_key, "node"], "left").selectExpr(
        *date_key,
        "node AS start_url",
        "CAST(coalesce(visited, 0) AS INT) AS pages_reached",
        """CASE WHEN loop IS NOT NULL THEN 'loop'
                WHEN visited IS NULL OR reached IS NOT NULL THEN 'broken'
                ELSE 'complete' END AS outcome""",
        "CASE WHEN visited IS NULL THEN node WHEN loop IS NULL THEN reached END AS missing_url",
    )
