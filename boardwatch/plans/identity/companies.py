"""Roll up subsidiaries' jobs to their ultimate parent company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.operators.chains import follow_chains
from boardwatch.plans.board import Board


def resolve_company_groups(companies: DataFrame) -> DataFrame:
    """Map each subsidiary `company` to its ultimate parent, `group_company`.

    If ownership forms a cycle, the smallest name in the cycle identifies the group.
    """
    subsidiaries = companies.where("parent_company IS NOT NULL")
    chains = follow_chains(
        subsidiaries.selectExpr("company AS node", "parent_company AS target")
    )
    return chains.selectExpr(
        "node AS company", "coalesce(loop, reached) AS group_company"
    )


def company_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open jobs per company group. A company with no listed parent is its own group."""
    board = Board(spark, data_dir)
    jobs_by_company = (
        board.open_jobs("company").where("company IS NOT NULL").groupBy("company")
    )
    return (
        jobs_by_company.agg(F.count("*").alias("jobs"))
        .join(resolve_company_groups(board.table("companies")), "company", "left")
        .withColumn("group_company", F.coalesce("group_company", "company"))
        .groupBy("group_company")
        .agg(
            F.sum("jobs").alias("open_jobs"),
            F.count("*").alias("hiring_companies"),
            F.expr("sum(IF(company = group_company, jobs, 0)) AS own_jobs"),
        )
    )
