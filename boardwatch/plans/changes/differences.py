"""Diffs between consecutive snapshots, using different keys and comparison rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar, date_literal
from boardwatch.functions.text import clean_text, tag_set
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.diff import (
    ALL_KINDS,
    CHANGED,
    diff_history,
    diff_snapshots,
    find_new_items,
)
from boardwatch.operators.joins import prefilter_by_key, salted_join
from boardwatch.operators.keys import assign_key
from boardwatch.operators.summarize import daily_change_counts
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.tables import JOB_FIELDS, read_table
from boardwatch.sources.workspace import save

COMPOSITE_KEY = ("company", "title", "location")
SCRAPED_FIELDS = ("title", "company", "location", "salary")
SHORT_FIELDS = (*JOB_FIELDS, "seniority", "job_type")


def diff_latest_snapshots(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> DataFrame:
    """Return the jobs added, removed or changed on the latest capture day, up to `until` if set."""
    board = Board(spark, data_dir, until)
    day = board.latest_day
    prev_date = board.previous_day
    current = board.jobs_on(day, *JOB_FIELDS)
    previous = board.jobs_on(prev_date, *JOB_FIELDS)
    return diff_snapshots(
        current, previous, KEY, JOB_FIELDS, ALL_KINDS, null_keys=False
    ).select(
        date_literal(day).alias("snapshot_date"),
        date_literal(prev_date).alias("prev_date"),
        "*",
    )


def new_rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new rows on the latest capture day, comparing full rows instead of keys.

    An edited job counts as new; a job that only changed its URL does not.
    """
    board = Board(spark, data_dir)
    current, previous = (
        board.table("job_snapshots").where(Calendar([day]).holds()).select(*JOB_FIELDS)
        for day in (board.latest_day, board.previous_day)
    )
    return find_new_items(current, previous)


def new_jobs_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's jobs whose (company, title, location) is not in the previous snapshot.

    A job can only be new if it just acquired its composite key, and a running sum of additions and
    removals gives the job count per key. Unchanged jobs are therefore filtered out after one diff.
    """
    board = Board(spark, data_dir)
    jobs = board.daily_jobs(*COMPOSITE_KEY)
    changes = diff_history(jobs, board.capture_days, [*KEY, *COMPOSITE_KEY])
    deltas = save(
        changes.selectExpr(*jobs.columns, "IF(change_type = 'added', 1, -1) AS step")
    )
    join_keys = ["snapshot_date", *COMPOSITE_KEY]
    running_window = Window.partitionBy(*COMPOSITE_KEY).orderBy("snapshot_date")
    existing_keys = (
        deltas.groupBy(join_keys)
        .agg(F.sum("step").alias("net"))
        .withColumn("holders", F.sum("net").over(running_window) - F.col("net"))
        .where("holders > 0")
        .select(join_keys)
    )
    additions = deltas.where("step = 1").drop("step")
    return salted_join(
        additions, existing_keys, join_keys, spread_by="job_key", how="left_anti"
    )


def diff_scraped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff raw scraped text day over day, labeling whitespace-only edits as "cosmetic"."""
    keyed, _ = assign_key(read_table(spark, data_dir, "scraped_jobs"))
    records = dedupe_snapshot(
        keyed.select("snapshot_date", *KEY, "page_id", *SCRAPED_FIELDS), KEY
    )
    before, after = (
        F.array(*(clean_text(f"{side}.{name}") for name in SCRAPED_FIELDS))
        for side in ("before_row", "after_row")
    )
    raw_type = F.col("change_type")
    change_type = F.when(
        (raw_type == CHANGED) & (before == after), "cosmetic"
    ).otherwise(raw_type)
    changes = diff_history(records, Calendar.of(keyed), KEY, SCRAPED_FIELDS)
    return changes.select("snapshot_date", *KEY, change_type.alias("change_type"))


def diff_any_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily diff to a non-job table, using each user's latest event per day."""
    events = (
        read_table(spark, data_dir, "events")
        .where("ts IS NOT NULL AND user_id IS NOT NULL")
        .withColumn("snapshot_date", F.col("ts").cast("date"))
    )
    state_cols = ["event_type", "value"]
    states = dedupe_snapshot(events, ["user_id"], ["ts", "event_id", *state_cols])
    return diff_history(
        states, Calendar.of(events), ["user_id"], state_cols
    ).selectExpr(
        "snapshot_date",
        "prev_date",
        "user_id",
        "change_type",
        "before_row.event_type AS old_event_type",
        "after_row.event_type AS new_event_type",
    )


def field_level_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edited field of a posting, with its old and new values as strings.

    Descriptions are compared by hash, and the full text is re-read only for those that changed.
    """
    board = Board(spark, data_dir)
    description_hash = F.unhex(F.sha2("description", 256)).alias("description")
    jobs = board.daily_jobs("page_id", *SHORT_FIELDS, description_hash)
    job_window = Window.partitionBy(*KEY).orderBy("snapshot_date")
    fields = F.struct(*SHORT_FIELDS, "description")
    edits = save(
        board.capture_days.attach(jobs)
        .select(
            "snapshot_date",
            *KEY,
            (F.lag("snapshot_date").over(job_window) == F.col("prev_date")).alias(
                "stayed"
            ),
            F.lag(fields).over(job_window).alias("old"),
            fields.alias("new"),
            F.array(F.lag("page_id").over(job_window), "page_id").alias("pages"),
        )
        .where("stayed AND old <> new")
    )
    values = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in SHORT_FIELDS
    )
    stack_expr = (
        f"stack({len(SHORT_FIELDS)}, {values}) AS (field_name, old_value, new_value)"
    )
    unpivoted = edits.selectExpr("snapshot_date", *KEY, stack_expr)
    field_edits = unpivoted.where("NOT (old_value <=> new_value)")
    return field_edits.unionByName(
        _description_edits(edits, board.captures(board.capture_days))
    )


def _description_edits(edits: DataFrame, captures: DataFrame) -> DataFrame:
    pages = edits.where("NOT (old.description <=> new.description)").selectExpr(
        "snapshot_date", *KEY, "posexplode(pages) AS (side, page_id)"
    )
    texts = prefilter_by_key(
        captures.select("page_id", "description"), pages, "page_id"
    ).distinct()
    return (
        pages.join(texts, "page_id")
        .groupBy("snapshot_date", *KEY)
        .agg(
            F.lit("description").alias("field_name"),
            F.min_by("description", "side").alias("old_value"),
            F.max_by("description", "side").alias("new_value"),
        )
    )


def tag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's added and dropped skill tags, ignoring order, duplicates and case."""
    board = Board(spark, data_dir)
    jobs = board.daily_jobs("tags").withColumn("tags", tag_set("tags"))
    return diff_history(jobs, board.capture_days, KEY, ["tags"], [CHANGED]).selectExpr(
        "snapshot_date",
        *KEY,
        "array_except(after_row.tags, before_row.tags) AS tags_added",
        "array_except(before_row.tags, after_row.tags) AS tags_dropped",
    )


def count_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and open jobs for each completed day."""
    board = Board(spark, data_dir)
    calendar = board.completed_days
    changes = diff_history(
        board.daily_jobs(*JOB_FIELDS, days=calendar), calendar, KEY, JOB_FIELDS
    )
    # An unpartitioned window is safe here because there is only one row per date.
    open_jobs = F.expr("sum(added - removed)").over(Window.orderBy("snapshot_date"))
    return daily_change_counts(changes, calendar).withColumn("open_jobs", open_jobs)
