"""Forecast daily postings using weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.joins import null_safe_join
from boardwatch.plans.board import Board
from boardwatch.sources.workspace import save

# Number of postings at which a job type's weekday shares get the same weight as the pooled shares.
POOLING_JOBS = 2000


def forecast_new_jobs(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 12),
    horizon_days: int = 14,
    training_weeks: int = 6,
) -> DataFrame:
    """Return forecast and actual postings per job type for `horizon_days` days from `start`.

    The forecast is the type's weekly mean over the `training_weeks` before `start`, multiplied by
    its share of postings on that weekday. Low-volume types shrink towards the board-wide shares.
    """
    end = start + timedelta(horizon_days - 1)
    daily_counts = save(
        Board(spark, data_dir)
        .jobs_as_first_seen("job_type", "posted_date")
        .where(
            F.col("posted_date").between(start - timedelta(weeks=training_weeks), end)
        )
        .groupBy("job_type", "posted_date")
        .agg(F.count("*").alias("actual"))
    )
    history = daily_counts.where(F.col("posted_date") < start)
    weekday = F.weekday("posted_date").alias("weekday")
    weekday_counts = history.groupBy("job_type", weekday).agg(
        F.sum("actual").alias("on_weekday")
    )
    # At most seven rows, so the unpartitioned window and the broadcast are cheap.
    pooled_shares = history.groupBy(weekday).agg(
        F.expr("sum(actual) / sum(sum(actual)) OVER () AS pooled")
    )
    horizon = (
        history.groupBy("job_type")
        .agg(F.sum("actual").alias("total"))
        .withColumn("posted_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .select("*", weekday)
        .join(F.broadcast(pooled_shares), "weekday", "left")
    )
    horizon = null_safe_join(horizon, weekday_counts, ["job_type", "weekday"], "left")
    horizon = null_safe_join(horizon, daily_counts, ["job_type", "posted_date"], "left")
    smoothed_share = (
        f"(on_weekday + {POOLING_JOBS} * pooled) / (total + {POOLING_JOBS})"
    )
    return horizon.fillna(0, ["on_weekday", "pooled", "actual"]).selectExpr(
        "job_type",
        "posted_date",
        "actual",
        f"total / {training_weeks} * {smoothed_share} AS forecast",
    )
