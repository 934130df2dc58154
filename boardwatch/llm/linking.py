"""Cluster bucket members by verified matches, without comparing all pairs in a bucket.

Pairs that are already connected need no verification. A few edges per member connect most of a
group of near duplicates, regardless of its size. After that, any new edge must involve a member
outside the bucket's largest class, so only those members are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.components import connected_components
from boardwatch.operators.joins import null_safe_join
from boardwatch.sources.workspace import save


def cluster_bucket_members(
    members: DataFrame,
    seed_pairs: DataFrame,
    may_match: Column,
    texts: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    expand_members: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each `node` in `texts` with its connected `component` over all within-bucket matches.

    `members` has `bucket`, `node` and any columns needed by `may_match`, a cheap symmetric
    predicate on two members, `a` and `b`. `verify_pairs` keeps the pairs whose `text_a` and
    `text_b` are similar. Two members of a bucket are connected if they pass both checks.
    `seed_pairs` holds candidate node pairs (`a`, `b`) to verify first. The choice of candidates
    affects the cost but not the result.

    If the members are large, pass compact rows with a `node` column instead. `expand_members`
    receives those rows with the `class` assigned from the seed pairs, and returns the full
    members, filtered by `filter_multi_class_buckets`.
    """

    def find_components(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(
                texts.selectExpr(f"node AS {side}", f"text AS text_{side}"), side
            )
        return connected_components(
            verify_pairs(pairs).selectExpr("class_a AS a", "class_b AS b")
        )

    seeds = save(
        seed_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    initial_classes = save(
        texts.select("node")
        .join(
            find_components(seeds.selectExpr("*", "a AS class_a", "b AS class_b")),
            "node",
            "left",
        )
        .selectExpr("node", "coalesce(component, node) AS class")
    )
    members = members.join(initial_classes, "node")
    if expand_members:
        members = expand_members(members)
    is_seed_pair = F.expr("least(a, b) = low AND greatest(a, b) = high")
    cross_class_pairs = _open_pairs(save(members), may_match)
    merged = find_components(
        cross_class_pairs.join(seeds.toDF("low", "high"), is_seed_pair, "left_anti")
    )
    return initial_classes.join(
        merged.withColumnRenamed("node", "class"), "class", "left"
    ).selectExpr("node", "coalesce(component, class) AS component")


def filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Keep only the members of buckets that contain more than one class."""
    buckets = members.groupBy("bucket").agg(
        F.expr("min(class) <> max(class) AS is_divided")
    )
    return null_safe_join(
        members, save(buckets.where("is_divided").select("bucket")), ["bucket"]
    )


def _open_pairs(members: DataFrame, may_match: Column) -> DataFrame:
    """Return the distinct candidate pairs that share a bucket but belong to different classes."""
    multi_class_buckets = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, class)).class AS largest"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
    )
    minority_members = null_safe_join(members, multi_class_buckets, ["bucket"]).where(
        "class <> largest"
    )
    join_condition = F.expr(
        "a.bucket = b.bucket AND (b.class = a.largest OR a.class < b.class)"
    )
    return (
        minority_members.alias("a")
        .join(members.alias("b"), join_condition & may_match)
        .selectExpr(
            "a.node AS a", "b.node AS b", "a.class AS class_a", "b.class AS class_b"
        )
        .distinct()
    )
