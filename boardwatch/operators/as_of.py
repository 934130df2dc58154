"""As-of join: match each row to the latest candidate within a relative date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.operators.joins import salted_join


def as_of_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    day_range: tuple[int, int],
) -> DataFrame:
    """As-of join two DataFrames that each have `item`, `day` and the `keys` columns.

    Each row matches the candidate with the same keys and the latest day from `day + day_range[0]`
    to `day + day_range[1]`, breaking ties by smallest item. Adds `match` and `match_day` and drops
    unmatched rows. Key comparison is null-safe.

    Matches are computed once per key and day, then joined back to the rows. Joining rows directly
    to candidates would cause a many-to-many explosion for large groups.
    """
    lookup_rows = df.selectExpr(*keys, "day", "NULL AS item", "true AS asked")
    candidate_rows = candidates.selectExpr(*keys, "day", "item", "false")
    window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(*day_range)
    )
    match_struct = F.expr(
        "IF(item IS NULL, NULL, named_struct('match_day', day, 'match', item))"
    )
    matches = (
        lookup_rows.union(candidate_rows)
        .groupBy(*keys, "day")
        .agg(F.min("item").alias("item"), F.bool_or("asked").alias("asked"))
        .withColumn("answer", F.max(match_struct).over(window))
        .where("asked AND answer IS NOT NULL")
        .select(*keys, "day", "answer.*")
    )
    return salted_join(df, matches, [*keys, "day"], spread_by="item")
