"""Upsert snapshots into the dashboard's jobs table and reconcile it against its sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import date_literal
from boardwatch.operators.dedupe import dedupe_snapshot, last_rows
from boardwatch.operators.diff import differing_fields
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.tables import JOB_FIELDS
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder

_JOB_FIELDS_STRUCT = f"struct({', '.join(JOB_FIELDS)})"


def upsert_warehouse_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert open jobs into the table at `output`, seeding it from `warehouse_jobs` if missing."""
    output = output or new_folder(spark, "warehouse")
    board = Board(spark, data_dir)
    target = read_latest(spark, output)
    if target is None:
        target = write_version(board.table("warehouse_jobs"), output)
    merged = merge_open_jobs(target, board.open_jobs(*JOB_FIELDS), board.latest_day)
    return write_version(merged, output)


def merge_open_jobs(
    target: DataFrame, open_jobs: DataFrame, day: date | None
) -> DataFrame:
    """Return `target` merged with the snapshot for `day`, with the `action` taken on each row.

    `action` is "inserted", "updated", "closed" or "kept". Rows edited manually after `day` are
    never overwritten, and `note` is always preserved.
    """
    existing = target.selectExpr(
        *KEY, f"{_JOB_FIELDS_STRUCT} AS stored", "is_open", "updated_on", "note"
    )
    incoming = open_jobs.selectExpr(*KEY, f"{_JOB_FIELDS_STRUCT} AS seen")
    action_expr = """CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN merged_on IS NULL OR updated_on > merged_on THEN 'kept'
        WHEN seen IS NULL THEN IF(is_open, 'closed', 'kept')
        WHEN is_open AND seen <=> stored THEN 'kept'
        ELSE 'updated'
    END"""
    return (
        existing.join(incoming, list(KEY), "full")
        .withColumn("merged_on", date_literal(day))
        .withColumn("action", F.expr(action_expr))
        .withColumn("job", F.expr("IF(action IN ('kept', 'closed'), stored, seen)"))
        .selectExpr(
            *KEY,
            "job.*",
            "IF(action = 'kept', is_open, action <> 'closed') AS is_open",
            "IF(action = 'kept', updated_on, merged_on) AS updated_on",
            "note",
            "action",
        )
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse row with the job's latest capture as of `updated_on`.

    `verdict` is "matches", "differs" or "no_source".
    """
    board = Board(spark, data_dir)
    target = board.table("warehouse_jobs").selectExpr(
        *KEY, "updated_on", f"{_JOB_FIELDS_STRUCT} AS stored"
    )
    captures = board.captures().selectExpr(
        "snapshot_date",
        "job_key AS source_key",
        "page_id",
        f"{_JOB_FIELDS_STRUCT} AS seen",
    )
    # Deduplicate first to limit join fan-out to one capture per date for each warehouse row.
    source = dedupe_snapshot(captures, ["source_key"]).drop("page_id")
    as_of_condition = F.expr("job_key = source_key AND snapshot_date <= updated_on")
    candidates = target.join(source, as_of_condition, "left").drop("source_key")
    return last_rows(candidates, KEY, ["snapshot_date"]).select(
        *KEY,
        F.col("snapshot_date").alias("source_date"),
        F.expr(
            "IF(seen IS NULL, 'no_source', IF(seen = stored, 'matches', 'differs')) AS verdict"
        ),
        differing_fields("stored", "seen", JOB_FIELDS).alias("differing_fields"),
    )
