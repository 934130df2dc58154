"""Detect new and expired jobs from the capture stream, without waiting for a day to complete."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.dedupe import last_rows
from boardwatch.operators.sessions import merge_sessions
from boardwatch.plans.board import KEY
from boardwatch.sources.tables import stream_table
from boardwatch.sources.workspace import new_folder
from boardwatch.streaming.batches import BatchTable, FetchLog, drain


def stream_first_seen_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each job exactly once, in the batch where it first appears."""
    output = output or new_folder(spark, "first-seen")
    captures_df = _stream_captures(spark, data_dir, files_per_batch).select(
        *KEY, "page_id", "snapshot_date", "title", "company"
    )
    first_seen_table = BatchTable(spark, f"{output}/announcements", captures_df.schema)
    drain(_dedupe_first_seen(captures_df), first_seen_table.add, f"{output}/checkpoint")
    return first_seen_table.read()


def stream_job_expiry(
    spark: SparkSession,
    data_dir: str,
    hours: int = 60,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each job's captures. A session expires after `hours` without a new capture.

    Expiry is measured against the latest capture of any job, so nothing expires if capturing stops.
    """
    output = output or new_folder(spark, "job-expiry")
    gap = timedelta(hours=hours)
    captures_df = _stream_captures(spark, data_dir, files_per_batch).select(
        "page_id", *KEY, "fetched_at"
    )
    merge_fn = partial(merge_sessions, keys=KEY, gap=gap)
    fetch_log = FetchLog(spark, f"{output}/sightings", captures_df.schema)
    sessions_table = BatchTable(
        spark, f"{output}/sessions", _to_sessions(captures_df).schema, merge_fn
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.add(
            merge_fn(_to_sessions(fetch_log.add(batch_df, batch_id))), batch_id
        )

    drain(captures_df, update_sessions, f"{output}/checkpoint")
    max_event_time = sessions_table.read().agg(F.max("last_seen")).scalar()
    return sessions_table.read().withColumn(
        "expired", F.col("last_seen") + F.lit(gap) < max_event_time
    )


def _to_sessions(captures_df: DataFrame) -> DataFrame:
    return captures_df.selectExpr(
        *KEY, "fetched_at AS first_seen", "fetched_at AS last_seen", "1L AS sightings"
    )


def _dedupe_first_seen(captures: DataFrame) -> DataFrame:
    """Keep one row per job: the lowest `page_id` in the batch where the job first appears.

    `dropDuplicates` would send all rows of a job to one task. An aggregation reduces them before
    the shuffle, and a job is new exactly when all its rows so far have the same batch timestamp.
    """
    deduped_df = last_rows(
        captures.withColumn("batch_time", F.current_timestamp()),
        KEY,
        order_by=[F.bitwise_not("page_id")],
        is_new=F.expr("min(batch_time) = max(batch_time)"),
    )
    return deduped_df.where("is_new").select(*captures.columns)


def _stream_captures(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    captures_df = stream_table(spark, data_dir, "job_snapshots", files_per_batch)
    return captures_df.where("job_key IS NOT NULL")
