"""Deduplicate rows by key.

These operators use aggregations rather than ranking windows: each task partially aggregates before
the shuffle, so even a heavily skewed key sends only one row per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.bloom import split_by_membership


def last_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Return the last row per key when sorted by `order_by`, ascending with nulls first.

    `measures` are additional aggregates over all rows for the key, computed in the same pass.
    """
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    grouped = rows.groupBy(*keys).agg(
        F.max_by(F.expr(f"struct({value_columns})"), F.struct(*order_by)).alias(
            "_last"
        ),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    columns = (
        f"`{name}`" if name in keys else f"_last.`{name}`" for name in rows.columns
    )
    return grouped.selectExpr(*columns, *measures)


def dedupe_snapshot(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = ("page_id",),
    **measures: Column,
) -> DataFrame:
    """Keep one row per `snapshot_date` and key, so an item captured twice is counted once."""
    return last_rows(rows, ["snapshot_date", *keys], order_by, **measures)


def dedupe_wide_snapshot(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = ("page_id",),
) -> DataFrame:
    """Apply `dedupe_snapshot` to wide rows, sorting and shuffling only possible duplicates.

    Duplicates are first found by key hash. `rows` is scanned three times, so materialize it first.
    """
    key_hash = F.xxhash64("snapshot_date", *keys)
    duplicates = (
        rows.groupBy(key_hash.alias("item")).count().where("count > 1").select("item")
    )
    candidate_rows, unique_rows = split_by_membership(rows, key_hash, duplicates)
    return unique_rows.unionByName(dedupe_snapshot(candidate_rows, keys, order_by))
