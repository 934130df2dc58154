"""Tables maintained incrementally from the change log stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boardwatch.days import Calendar
from boardwatch.operators.dedupe import dedupe_snapshot, last_rows
from boardwatch.operators.summarize import count_kinds, summarize
from boardwatch.plans.board import KEY
from boardwatch.plans.changes.recorded import ENTRY_ORDER, IS_OPEN_AFTER_CHANGE
from boardwatch.sources.publish import publish
from boardwatch.sources.tables import read_table, stream_table
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder
from boardwatch.streaming.batches import BatchTable, DatedBatchTable, drain


def stream_current_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply change log entries to a table of open jobs as they arrive, and return the table.

    The streaming state holds the latest entry per job, and each batch upserts the jobs it affects.
    Removals are kept as tombstones, so that a late-arriving addition cannot reopen a job.
    """
    output = output or new_folder(spark, "current-jobs")
    changes_df = stream_table(
        spark, data_dir, "logged_changes", files_per_batch
    ).select(*KEY, *ENTRY_ORDER, "change_type", "after_row")
    get_latest_changes = partial(last_rows, keys=KEY, order_by=ENTRY_ORDER)
    table = BatchTable(spark, f"{output}/jobs", changes_df.schema, get_latest_changes)
    drain(get_latest_changes(changes_df), table.add, f"{output}/checkpoint")
    open_jobs_df = table.read().where(IS_OPEN_AFTER_CHANGE)
    return open_jobs_df.selectExpr(
        *KEY, "change_id", "snapshot_date AS last_change", "after_row.*"
    )


def stream_change_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    view: str = "change_counts",
) -> DataFrame:
    """Update and publish change counts per day and country as change log entries arrive.

    A rerun can supersede an entry, and a running sum cannot retract it. Each batch therefore
    recomputes the counts for the dates it affects and keeps the existing counts for the rest.
    """
    output = output or new_folder(spark, "change-counts")
    changes_df = stream_table(
        spark, data_dir, "logged_changes", files_per_batch
    ).selectExpr(
        *KEY,
        *ENTRY_ORDER,
        "change_type",
        "IF(change_type = 'removed', before_row.location, after_row.location) AS location",
    )
    dedupe_changes = partial(dedupe_snapshot, keys=KEY, order_by=["change_id"])
    table = DatedBatchTable(
        spark, f"{output}/entries", changes_df.schema, "snapshot_date", dedupe_changes
    )
    places_df = read_table(spark, data_dir, "places")

    def count_changes(days: Calendar) -> DataFrame:
        enriched_df = table.read(days).join(places_df, "location", "left")
        return summarize(enriched_df, ["snapshot_date", "country"], count_kinds())

    def read_latest_counts() -> DataFrame:
        counts_df = read_latest(spark, f"{output}/counts")
        return count_changes(Calendar()) if counts_df is None else counts_df

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        _, affected_days = table.add(batch_df, batch_id)
        counts_df = (
            read_latest_counts()
            .where(~affected_days.holds())
            .union(count_changes(affected_days))
        )
        publish(write_version(counts_df, f"{output}/counts"), view)

    drain(changes_df, update_counts, f"{output}/checkpoint")
    return publish(read_latest_counts(), view)
