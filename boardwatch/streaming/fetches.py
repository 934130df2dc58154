"""Streaming jobs that monitor the page fetches of an in-progress capture."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.times import seconds_between, time_bucket
from boardwatch.operators.joins import grid_join
from boardwatch.operators.keys import assign_key
from boardwatch.operators.summarize import summarize
from boardwatch.plans.site import IS_COMPLETE, extract_listed_jobs
from boardwatch.sources.tables import stream_table
from boardwatch.sources.workspace import new_folder, save
from boardwatch.streaming.batches import BatchTable, FetchLog, drain

_WINDOW_SCHEMA = "window_start TIMESTAMP_NTZ, fetches BIGINT, failures BIGINT"
_MATCH_SCHEMA = (
    "listing_page_id BIGINT, job_key STRING, detail_page_id BIGINT, wait_seconds BIGINT"
)
# To limit skew, a task joins at most about this many of a job's listings with as many detail pages.
_HOT_KEY_THRESHOLD = 1000


def stream_fetch_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the fetch failure rate over one-hour windows that slide every 15 minutes."""
    output = output or new_folder(spark, "fetch-windows")
    pages_df = stream_table(spark, data_dir, "job_pages", files_per_batch)
    responses_df = pages_df.select("page_id", "fetched_at", "http_status")
    fetch_log = FetchLog(spark, f"{output}/fetches", responses_df.schema)
    windows_table = BatchTable(
        spark, f"{output}/windows", _WINDOW_SCHEMA, _sum_window_counts
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = fetch_log.add(batch_df, batch_id).select(
            F.window("fetched_at", "1 hour", "15 minutes").start.alias("window_start"),
            F.expr("1L AS fetches"),
            F.expr("IF(http_status = 200, 0L, 1L) AS failures"),
        )
        windows_table.add(_sum_window_counts(counts_df), batch_id)

    drain(responses_df, aggregate_batch, f"{output}/checkpoint")
    return windows_table.read().withColumn(
        "failure_share", F.expr("failures / fetches")
    )


def stream_listing_detail_match(
    spark: SparkSession,
    data_dir: str,
    hours: int = 8,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Left join each listed job to its detail pages fetched up to `hours` later.

    Either side may arrive first or arbitrarily late, so a stream-stream join could never evict
    its state. Fetches are stored instead, and each batch is joined with those close to it in time.
    """
    output = output or new_folder(spark, "listing-matches")
    max_wait = timedelta(hours=hours)
    listings_df = stream_table(spark, data_dir, "listing_pages", files_per_batch)
    pages_df = stream_table(spark, data_dir, "job_pages", files_per_batch)
    details_df, _ = assign_key(pages_df.where(IS_COMPLETE))
    fetches_df = (
        extract_listed_jobs(listings_df, "page_id", "fetched_at")
        .withColumn("is_listing", F.lit(True))
        .union(details_df.selectExpr("page_id", "fetched_at", "job_key", "false"))
    )
    fetch_log = FetchLog(spark, f"{output}/fetches", fetches_df.schema)
    matches_table = BatchTable(spark, f"{output}/matches", _MATCH_SCHEMA)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = save(fetch_log.add(batch_df, batch_id))
        prior_df = fetch_log.earlier(new_df, batch_id, within=max_wait)
        matches_table.add(
            _join_listings_to_details(new_df, new_df.union(prior_df), max_wait).union(
                _join_listings_to_details(prior_df, new_df, max_wait)
            ),
            batch_id,
        )

    drain(fetches_df, match_batch, f"{output}/checkpoint")
    listed_jobs_df = (
        fetch_log.read()
        .where("is_listing")
        .selectExpr("page_id AS listing_page_id", "job_key")
    )
    return listed_jobs_df.join(matches_table.read(), listed_jobs_df.columns, "left")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    aggregations = {"fetches": F.sum("fetches"), "failures": F.sum("failures")}
    return summarize(counts, ["window_start"], aggregations)


def _join_listings_to_details(
    listings_df: DataFrame, details_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Join on job key and time bucket, so that only fetches close in time are compared."""
    bucket = time_bucket("fetched_at", max_wait)
    bucketed_listings_df = listings_df.where("is_listing").select(
        F.col("page_id").alias("listing_page_id"),
        F.col("fetched_at").alias("listed_at"),
        "job_key",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )
    listed_at = F.col("listed_at")
    fetched_at = F.col("fetched_at")
    bucketed_details_df = details_df.where("NOT is_listing").withColumn("slot", bucket)
    page_id_cols = "listing_page_id", "page_id"
    return (
        grid_join(
            bucketed_listings_df,
            bucketed_details_df,
            ["job_key", "slot"],
            page_id_cols,
            _HOT_KEY_THRESHOLD,
        )
        .where(fetched_at.between(listed_at, listed_at + F.lit(max_wait)))
        .select(
            "listing_page_id",
            "job_key",
            F.col("page_id").alias("detail_page_id"),
            seconds_between(listed_at, fetched_at).alias("wait_seconds"),
        )
    )
