"""Compare snapshots of any keyed table.

Each change record has a `change_type`, a list of `changed_fields`, and the compared values in the
`before_row` and `after_row` structs. A struct is null when the key is absent from that snapshot.
Comparisons use null-safe equality. Snapshots must contain one row per key; see `dedupe`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.joins import null_safe_join

ADDED, REMOVED, CHANGED = ALL_KINDS = ("added", "removed", "changed")


def find_new_items(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str] | None = None,
    null_keys: bool = True,
) -> DataFrame:
    """Return the rows of `current` whose key is absent from `previous`.

    Without `keys`, deduplicate `current` and compare on all columns. Pass `null_keys=False` for
    non-nullable keys so the join can reuse the existing partitioning of its inputs.
    """
    if not keys:
        return find_new_items(current.distinct(), previous, current.columns)
    return _join(
        current, previous.select(*keys).distinct(), keys, "left_anti", null_keys
    )


def flag_new_items(
    current: DataFrame, previous: DataFrame, keys: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """Add an `is_new` flag to `current`, true when the key is absent from `previous`."""
    previous_keys = previous.select(*keys).distinct().withColumn("is_new", F.lit(False))
    return _join(current, previous_keys, keys, "left", null_keys).fillna(
        {"is_new": True}
    )


def diff_snapshots(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    kinds: Sequence[str] = (ADDED,),
    null_keys: bool = True,
) -> DataFrame:
    """Return the changes from `previous` to `current`, filtered to the change types in `kinds`."""
    after = current.select(*keys, F.struct(*fields).alias("after_row"))
    if set(kinds) == {ADDED}:
        # Detecting additions only requires the keys of the previous snapshot.
        null_row = F.lit(None).cast(after.schema["after_row"].dataType)
        pairs = find_new_items(after, previous, keys, null_keys).withColumn(
            "before_row", null_row
        )
    else:
        before = previous.select(*keys, F.struct(*fields).alias("before_row"))
        pairs = _join(after, before, keys, "full", null_keys)
    return _classify_changes(
        pairs.where("NOT (before_row <=> after_row)"), keys, fields, kinds
    )


def diff_history(
    snapshots: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    fields: Sequence[str] = (),
    kinds: Sequence[str] = ALL_KINDS,
) -> DataFrame:
    """Compare each date in `calendar` with the previous one, using a single shuffle.

    Equivalent to running `diff_snapshots` for each day and adding `snapshot_date` and `prev_date`.
    A date without rows is treated as an empty snapshot. Each key has at most one row per date, so
    there is no key skew.
    """
    window = Window.partitionBy(*keys).orderBy("snapshot_date")
    with_dates = calendar.attach(
        snapshots.select("snapshot_date", *keys, F.struct(*fields).alias("present"))
    )
    in_prev = F.lag("snapshot_date").over(window) == F.col("prev_date")
    in_next = F.lead("snapshot_date").over(window).eqNullSafe(F.col("next_date"))
    transitions = with_dates.select(
        "*",
        F.when(in_prev, F.lag("present").over(window)).alias("earlier"),
        in_next.alias("stays"),
    ).where("NOT (stays AND earlier <=> present)")
    # A row can emit two changes: an addition or update on its date, and a removal on the next.
    pairs = transitions.select(
        *keys,
        F.expr("""stack(2,
                NOT (earlier <=> present), snapshot_date, prev_date, earlier, present,
                NOT stays, next_date, snapshot_date, present, NULL
            ) AS (happened, snapshot_date, prev_date, before_row, after_row)"""),
    ).where("happened")
    return _classify_changes(
        pairs, ["snapshot_date", "prev_date", *keys], fields, kinds
    )


def diff_days(
    snapshots: DataFrame,
    calendar: Calendar,
    days: Calendar,
    keys: Sequence[str],
    fields: Sequence[str] = (),
    kinds: Sequence[str] = ALL_KINDS,
) -> DataFrame:
    """Compute `diff_history` for `days`, reading only those dates and their predecessors.

    When only additions are requested, only the keys are read from the preceding dates.
    """
    prev_days = Calendar(map(calendar.before, days))
    scan_days = days | prev_days
    if set(kinds) != {ADDED} or scan_days == days:
        changes = diff_history(
            snapshots.where(scan_days.holds()), scan_days, keys, fields, kinds
        )
        return changes.where(days.holds())
    current = scan_days.attach(snapshots.where(days.holds()))
    previous = scan_days.attach(snapshots.where(prev_days.holds())).withColumns(
        {"snapshot_date": F.col("next_date"), "prev_date": F.col("snapshot_date")}
    )
    return diff_snapshots(
        current, previous, ["snapshot_date", "prev_date", *keys], fields
    )


def differing_fields(before: str, after: str, fields: Sequence[str]) -> Column:
    """Return the `fields` that differ between two structs, in order; empty if either is null."""
    field_exprs = ", ".join(
        f"IF(`{before}`.`{field}` <=> `{after}`.`{field}`, '', '{field}')"
        for field in fields
    )
    return F.expr(
        f"array_remove(IF(`{before}` IS NULL OR `{after}` IS NULL, array(''), array({field_exprs})), '')"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_keys: bool
) -> DataFrame:
    if null_keys:
        return null_safe_join(left, right, keys, how)
    joined = left.join(right, list(keys), how)
    return joined.select(
        *left.columns, *(c for c in joined.columns if c not in left.columns)
    )


def _classify_changes(
    pairs: DataFrame,
    id_cols: Sequence[str],
    fields: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    if unknown_kinds := set(kinds) - set(ALL_KINDS):
        raise ValueError(f"unknown kinds of change: {sorted(unknown_kinds)}")
    change_type = F.expr(f"""CASE WHEN before_row IS NULL THEN '{ADDED}'
                 WHEN after_row IS NULL THEN '{REMOVED}'
                 ELSE '{CHANGED}' END""")
    return pairs.where(change_type.isin(*kinds)).select(
        *id_cols,
        change_type.alias("change_type"),
        differing_fields("before_row", "after_row", fields).alias("changed_fields"),
        "before_row",
        "after_row",
    )
