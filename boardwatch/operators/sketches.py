"""Bounded-size sketches for approximate counts over the full history."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^15 registers: 16 KB per sketch, with a standard error of about 0.6%.
_HLL_PRECISION = 15
# Pre-merge per-task sketches into this many groups so no single task has to read them all.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find the non-null values that occur in at least `min_share` of the rows, in a single pass.

    Returns `dimension` (the column name), `label` and `estimate`, whose error is at most
    `tolerance` times the row count. There are no false negatives, and no value with a share below
    `min_share - 2 * tolerance` is returned. Each task maintains a fixed-size Misra-Gries sketch.
    """
    # With m counters, the estimation error is less than 4 / m of the row count.
    num_counters = ceil(4 / tolerance)
    k = ceil(1 / (min_share - 2 * tolerance))
    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    sketches = grouped.agg(
        F.count("*").alias("_rows"),
        *(
            F.expr(
                f"approx_top_k_accumulate(CAST(`{name}` AS STRING), {num_counters})"
            ).alias(name)
            for name in columns
        ),
    )
    top_k_sql = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine(`{name}`, {num_counters}), {k})"
        for name in columns
    )
    return (
        sketches.groupBy(F.lit(True))
        .agg(F.sum("_rows").alias("_rows"), F.expr(f"map({top_k_sql}) AS leaders"))
        .selectExpr("_rows", "explode(leaders) AS (dimension, items)")
        .selectExpr("_rows", "dimension", "inline(items) AS (label, estimate)")
        .where(f"label IS NOT NULL AND estimate >= _rows * {min_share - tolerance}")
        .drop("_rows")
    )
