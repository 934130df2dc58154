"""The daily pipeline, triggered by capture markers as they arrive.

Detecting a removed job requires a complete daily snapshot, and streaming pages could split a day
across batches. The stream therefore reads markers, each signalling that a day has fully landed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boardwatch.days import Calendar
from boardwatch.operators.diff import ADDED, REMOVED
from boardwatch.plans.daily.change_log import flat_entries
from boardwatch.plans.daily.run import DailyConfig, DailyRun
from boardwatch.sources.tables import read_table_on, stream_table
from boardwatch.sources.workspace import new_folder
from boardwatch.streaming.batches import drain


def run_daily(
    markers: DataFrame, read_pages: Callable[[Calendar], DataFrame], run: DailyRun
) -> None:
    """Process every unfinished day that has a capture marker, then stop.

    `read_pages` is called with each batch's days, so that it picks up newly landed files.
    """

    def run_marked_days(batch_df: DataFrame, _: int) -> None:
        days = Calendar.of(batch_df)
        run.run_days(read_pages(days), days)

    drain(markers, run_marked_days, f"{run.output}/checkpoint")


def incremental_daily_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    database_url: str | None = None,
    database_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Process days with new capture markers, and return the log of all added and removed jobs."""
    config = DailyConfig(
        kinds=(ADDED, REMOVED),
        database_url=database_url,
        database_options=database_options,
    )
    run = DailyRun(spark, output or new_folder(spark, "incremental-run"), config)
    markers_df = stream_table(spark, data_dir, "capture_markers", files_per_batch)
    run_daily(markers_df, partial(read_table_on, spark, data_dir, "job_pages"), run)
    return flat_entries(run.changes()).drop(
        "company", "location", "salary", "posted_date"
    )
