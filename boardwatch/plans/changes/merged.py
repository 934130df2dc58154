"""Merge all of the board's current and legacy storage formats into a single history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar, date_literal
from boardwatch.functions.values import iso_date
from boardwatch.operators.dedupe import dedupe_snapshot
from boardwatch.operators.diff import diff_history
from boardwatch.operators.keys import assign_key
from boardwatch.plans.board import KEY, Board
from boardwatch.plans.changes.recorded import ENTRY_ORDER, IS_OPEN_AFTER_CHANGE
from boardwatch.plans.site import IS_COMPLETE
from boardwatch.sources.dated import completed_days, write_date_partitions
from boardwatch.sources.workspace import new_folder, save

# In ascending priority: if several sources have keys for a date, the last takes precedence.
SOURCES = ("log", "export", "snapshot", "scrape", "pages")
_EXPORT_PREFIX_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}),([^,]*),"


def merge_stored_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge job keys from all sources into a `history` table, and log additions and removals.

    Each date uses the keys of its highest-priority source and is diffed against the previous date
    regardless of that date's source, so a format change does not cause jobs to be reported as new.
    """
    output = output or new_folder(spark, "merged-history")
    ranked = (
        keys.select("snapshot_date", *KEY, F.lit(SOURCES.index(source)).alias("rank"))
        for source, keys in _keys_by_source(Board(spark, data_dir)).items()
    )
    grouped = reduce(DataFrame.union, ranked).groupBy("snapshot_date", *KEY)
    candidates = save(grouped.agg(F.max("rank").alias("rank")))
    # Safe to broadcast because there is only one row per date.
    selected = save(
        candidates.groupBy("snapshot_date").agg(F.max("rank").alias("rank"))
    )
    selected = F.broadcast(
        selected.withColumn("source", F.lit(list(SOURCES))[F.col("rank")])
    )

    def overwrite(name: str, df: DataFrame) -> DataFrame:
        return write_date_partitions(
            df, f"{output}/{name}", completed_days(spark, f"{output}/{name}")
        )

    history = overwrite(
        "history", candidates.join(selected, ["snapshot_date", "rank"]).drop("rank")
    )
    changes = diff_history(history, Calendar.of(selected), KEY).join(
        selected, "snapshot_date"
    )
    entries = changes.select(
        "snapshot_date", "prev_date", *KEY, "change_type", "source"
    )
    return overwrite("changes", entries)


def _keys_by_source(board: Board) -> dict[str, DataFrame]:
    day, url = (
        F.regexp_extract("line_text", _EXPORT_PREFIX_PATTERN, group) for group in (1, 2)
    )
    lines = board.table("export_lines")
    exported = lines.select(iso_date(day).alias("snapshot_date"), url.alias("url"))
    pages = board.table("job_pages").where(board.marked_days.holds()).where(IS_COMPLETE)
    return {
        "log": _open_jobs_from_log(board.table("logged_changes")),
        "export": assign_key(exported.dropna())[0],
        "snapshot": board.captures(board.marked_days),
        "scrape": assign_key(board.table("scraped_jobs"))[0],
        "pages": assign_key(pages)[0],
    }


def _open_jobs_from_log(log: DataFrame) -> DataFrame:
    """Return the open jobs on each log date, forward-filling a job's state until its next entry."""
    dates = F.array(*map(date_literal, Calendar.of(log))).cast("array<date>")
    valid_to = F.lead("snapshot_date").over(
        Window.partitionBy(*KEY).orderBy("snapshot_date")
    )
    open_dates = (
        "filter(dates, day -> day >= snapshot_date AND (day < until OR until IS NULL))"
    )
    return (
        dedupe_snapshot(
            log.select(*KEY, *ENTRY_ORDER, "change_type"), KEY, ["change_id"]
        )
        .withColumn("until", valid_to)
        .where(IS_OPEN_AFTER_CHANGE)
        .withColumn("dates", dates)
        .selectExpr(f"explode({open_dates}) AS snapshot_date", *KEY)
    )
