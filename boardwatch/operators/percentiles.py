"""Exact percentiles for groups that are too large for a single task.

Spark's `percentile` collects all distinct values of a group in one buffer. This module instead
builds a histogram, uses cumulative counts to locate the bucket containing each target rank, and
sorts only the values in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.operators.joins import null_safe_join


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: float,
    count_as: str = "n",
) -> DataFrame:
    """Return the non-null value count and one column per named quantile for each group.

    Quantile q is the value at position q * (n - 1) in ascending order, interpolated linearly.
    `bucket_width` only affects performance. A task processes either one group's buckets or one
    bucket's distinct values, so the optimal width is sqrt(value range * resolution).
    """
    value_counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bucket", F.floor(F.col("_value") / bucket_width))
    )
    window = Window.partitionBy(*group_cols)
    buckets = (
        value_counts.groupBy(*group_cols, "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_first": F.sum("_rows").over(window.orderBy("_bucket"))
                - F.col("_rows"),
                "_n": F.sum("_rows").over(window),
            }
        )
    )
    positions = {name: f"({float(q)}D * (_n - 1))" for name, q in quantiles.items()}
    contains_target_rank = " OR ".join(
        _covers_rank_sql(rank)
        for position in positions.values()
        for rank in _ranks_around(position)
    )
    target_buckets = buckets.where(contains_target_rank).drop("_rows")
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_bucket").orderBy("_value")
    )
    return (
        null_safe_join(value_counts, target_buckets, [*group_cols, "_bucket"])
        .withColumn("_first", F.col("_first") + running_count - F.col("_rows"))
        .groupBy(*group_cols, "_n")
        .agg(
            *(
                F.expr(_interpolate_sql(position)).alias(name)
                for name, position in positions.items()
            )
        )
        .withColumnRenamed("_n", count_as)
    )


def _ranks_around(position: str) -> tuple[str, str]:
    return f"floor({position})", f"ceil({position})"


def _covers_rank_sql(rank: str) -> str:
    """Build a SQL predicate that checks whether `rank` is in `[_first, _first + _rows)`."""
    return f"({rank} >= _first AND {rank} < _first + _rows)"


def _interpolate_sql(position: str) -> str:
    low, high = (
        f"double(max(IF({_covers_rank_sql(rank)}, _value, NULL)))"
        for rank in _ranks_around(position)
    )
    return f"{low} + ({position} - floor({position})) * ({high} - {low})"
