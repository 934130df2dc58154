"""Frequent itemset mining and clustering of skills, taken from the tags of each job's latest row."""

from __future__ import annotations

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import tag_set
from boardwatch.plans.board import Board
from boardwatch.plans.models.training import MAX_WIDTH, fit_feature_space
from boardwatch.sources.workspace import save_and_count


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, min_jobs: int = 10, min_percent: float = 1.0
) -> DataFrame:
    """Find skill sets that occur in at least `min_jobs` jobs and `min_percent` of tagged jobs.

    `lift` is the ratio of a set's frequency to that expected if its skills were independent.
    """
    jobs, total = _load_tagged_jobs(spark, data_dir)
    min_count = max(min_jobs, ceil(total * min_percent / 100))
    if min_count > total:
        return spark.createDataFrame(
            [], "tag_set ARRAY<STRING>, jobs BIGINT, lift DOUBLE"
        )
    # Subtract 0.5 so that floating-point error cannot change which sets meet the threshold.
    fp_growth = FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / total)
    itemsets = fp_growth.fit(jobs).freqItemsets.selectExpr(
        "sort_array(items) AS tag_set", "freq AS jobs"
    )
    singletons = itemsets.where("size(tag_set) = 1")
    tag_shares = singletons.selectExpr("tag_set[0] AS tag", f"jobs / {total} AS share")
    return (
        itemsets.where("size(tag_set) > 1")
        .withColumn("tag", F.explode("tag_set"))
        .join(tag_shares, "tag")
        .groupBy("tag_set", "jobs")
        .agg((F.col("jobs") / total / F.product("share")).alias("lift"))
    )


def segment_jobs_by_tags(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 6,
    seed: int = 1,
    max_features: int = MAX_WIDTH,
) -> DataFrame:
    """Cluster tagged jobs with k-means, adding each segment's size and most frequent tag."""
    jobs, total = _load_tagged_jobs(spark, data_dir)
    assignments = jobs.withColumn("segment", F.lit(0))
    if total:
        vectors = fit_feature_space(jobs, max_features).vectorizer().transform(jobs)
        # Deduplicate identical vectors into weighted points to keep each iteration cheap.
        points, num_points = save_and_count(vectors.groupBy("features").count())
        if num_points > 1:
            k = min(num_segments, num_points)
            k_means = KMeans(k=k, seed=seed, weightCol="count", predictionCol="segment")
            assignments = k_means.fit(points).transform(vectors)
    # One row per segment. Each job has exactly one tag at position 0, which gives the job count.
    segment_stats = (
        assignments.selectExpr("segment", "posexplode(tokens) AS (position, tag)")
        .groupBy("segment", "tag")
        .agg(F.count("*").alias("jobs"), F.expr("count_if(position = 0) AS firsts"))
        .groupBy("segment")
        .agg(
            F.sum("firsts").alias("segment_jobs"),
            F.expr("min_by(tag, (-jobs, tag)) AS top_tag"),
        )
    )
    with_stats = assignments.join(F.broadcast(segment_stats), "segment")
    return with_stats.select("job_key", "segment", "segment_jobs", "top_tag")


def _load_tagged_jobs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    jobs = Board(spark, data_dir).jobs_as_last_seen("tags")
    tagged = jobs.select("job_key", tag_set("tags").alias("tokens")).where(
        "size(tokens) > 0"
    )
    return save_and_count(tagged)
