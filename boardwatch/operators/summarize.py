"""Aggregates and rankings for reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.diff import ALL_KINDS
from boardwatch.operators.joins import salted_join


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    top: int | None = None,
) -> DataFrame:
    """Compute `measures` per group, or globally if `group_cols` is empty.

    If `top` is set, keep only that many groups, ranked in `place` by the first measure descending.
    Ties are broken by the group columns ascending, with nulls last.
    """
    groups = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    if top is None:
        return groups
    return top_rows(
        groups, top, [F.desc(next(iter(measures))), *map(F.asc_nulls_last, group_cols)]
    )


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows by `order_by`, overall or `within` groups, numbered by `place`.

    Spark applies the limit in each task before the shuffle, so no task sorts an entire group.
    """
    if not within:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(row_number.alias("place"), "*").where(F.col("place") <= n)


def rank_by_count(
    df: DataFrame, within: Sequence[str], count_col: str, rank_as: str, spread_by: str
) -> DataFrame:
    """Rank rows `within` groups by `count_col` descending. Ties share a rank.

    The window runs over distinct counts rather than rows. Counts that sum to n have fewer than
    sqrt(2n) distinct values, so the window stays small even for large groups. Ties can skew the
    join back to the rows, so it is salted on `spread_by`, a column that varies among tied rows.
    """
    window = Window.partitionBy(*within).orderBy(F.desc(count_col))
    ranks = (
        df.groupBy(*within, count_col)
        .agg(F.count("*").alias("ties"))
        .withColumn(
            rank_as, (F.sum("ties").over(window) - F.col("ties") + 1).cast("int")
        )
        .drop("ties")
    )
    return salted_join(df, ranks, [*within, count_col], spread_by)


def count_kinds(kinds: Sequence[str] = ALL_KINDS) -> dict[str, Column]:
    """Return a mapping from each change type to an expression that counts it."""
    return {kind: F.expr(f"count_if(change_type = '{kind}')") for kind in kinds}


def daily_change_counts(
    changes: DataFrame, calendar: Calendar, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Count changes by type for each date in `calendar`, with zeros for dates without changes."""
    counts = summarize(changes, ["snapshot_date"], count_kinds(kinds))
    return fill_missing_dates(counts, calendar, zero=kinds)


def fill_missing_dates(
    metrics: DataFrame, calendar: Calendar, zero: Sequence[str] = ()
) -> DataFrame:
    """Return daily metrics for every date in `calendar`. Columns in `zero` default to 0."""
    date_spine = calendar.frame(metrics.sparkSession).select("snapshot_date")
    return date_spine.join(metrics, "snapshot_date", "left").fillna(0, list(zero))
