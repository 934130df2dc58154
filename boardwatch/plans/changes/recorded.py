"""Replay, compact and audit a change log whose snapshots no longer exist.

Reruns can write duplicate entries for a date and job; the one with the highest `change_id` is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar, date_literal
from boardwatch.operators.dedupe import dedupe_snapshot, last_rows
from boardwatch.plans.board import KEY
from boardwatch.sources.dated import write_date_partitions
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import new_folder

# A job's entries are applied in this order, regardless of when they were recorded.
ENTRY_ORDER = ("snapshot_date", "change_id")
IS_OPEN_AFTER_CHANGE = "change_type IN ('added', 'changed')"

REPLAY_DATES = (date(2023, 11, 15), date(2023, 11, 30), date(2023, 12, 31))


def replay_change_log(
    spark: SparkSession, data_dir: str, as_of: Sequence[date] = REPLAY_DATES
) -> DataFrame:
    """Reconstruct a point-in-time snapshot for each `as_of` date using only the change log."""
    dates = F.array(*map(date_literal, Calendar(as_of)))
    entries_as_of = (
        read_table(spark, data_dir, "logged_changes")
        .select(
            F.explode(dates).alias("as_of"),
            *KEY,
            *ENTRY_ORDER,
            "change_type",
            "after_row",
        )
        .where("snapshot_date <= as_of")
    )
    return (
        last_rows(entries_as_of, ["as_of", *KEY], ENTRY_ORDER)
        .where(IS_OPEN_AFTER_CHANGE)
        .selectExpr("as_of", *KEY, "snapshot_date AS last_change", "after_row.*")
    )


def compact_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one net change per job and month, dropping changes that cancel out."""
    monthly = (
        _read_deduped_log(spark, data_dir)
        .groupBy(F.trunc("snapshot_date", "month").alias("month_start"), *KEY)
        .agg(
            F.expr("min_by(change_type <> 'added', snapshot_date) AS was_open"),
            F.expr("max_by(change_type <> 'removed', snapshot_date) AS is_open"),
            F.expr("min_by(before_row, snapshot_date) AS before_row"),
            F.expr("max_by(after_row, snapshot_date) AS after_row"),
            F.count("*").alias("entries"),
        )
    )
    has_net_change = (
        "was_open <> is_open OR (is_open AND NOT (before_row <=> after_row))"
    )
    net_changes = monthly.where(has_net_change).selectExpr(
        "month_start",
        *KEY,
        "IF(was_open, IF(is_open, 'changed', 'removed'), 'added') AS net_type",
        "IF(was_open, before_row, NULL) AS before_row",
        "IF(is_open, after_row, NULL) AS after_row",
        "entries",
    )
    output = output or new_folder(spark, "monthly-changes")
    log_days = Calendar.of(read_table(spark, data_dir, "logged_changes"))
    return write_date_partitions(
        net_changes,
        output,
        [day.replace(day=1) for day in log_days],
        column="month_start",
    )


def audit_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries inconsistent with the job's previous entry, indicating lost or faulty runs."""
    state_after = F.expr(
        f"struct(change_id, {IS_OPEN_AFTER_CHANGE} AS is_open, after_row)"
    )
    problem_expr = """CASE
        WHEN change_type NOT IN ('added', 'changed', 'removed') THEN 'unknown_type'
        WHEN change_type = 'added' THEN IF(previous.is_open, 'added_while_open', NULL)
        WHEN previous.is_open IS NOT TRUE THEN 'not_open'
        WHEN NOT (before_row <=> previous.after_row) THEN 'before_mismatch'
    END"""
    job_window = Window.partitionBy(*KEY).orderBy("snapshot_date")
    return (
        _read_deduped_log(spark, data_dir)
        .withColumn("previous", F.lag(state_after).over(job_window))
        .selectExpr(
            "change_id",
            "snapshot_date",
            *KEY,
            f"{problem_expr} AS problem",
            "previous.change_id AS previous_change_id",
        )
        .where("problem IS NOT NULL")
    )


def _read_deduped_log(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_table(spark, data_dir, "logged_changes").drop(
        "prev_date", "recorded_at"
    )
    return dedupe_snapshot(entries, KEY, ["change_id"])
