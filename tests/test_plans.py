"""Test the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boardwatch.operators.chains import follow_chains
from boardwatch.operators.components import connected_components
from boardwatch.operators.joins import grid_join
from boardwatch.operators.summarize import rank_by_count
from boardwatch.plans.changes import differences, history
from boardwatch.plans.daily.run import daily_run_end_to_end
from boardwatch.plans.dashboard import breakdowns, serving, trends
from boardwatch.plans.extraction import pages
from boardwatch.plans.identity import openings
from boardwatch.plans.quality.records import validate_snapshots
from boardwatch.plans.site import extract_listed_jobs
from boardwatch.plans.warehouse import merge
from boardwatch.sources import tables
from boardwatch.sources.workspace import save
from tests.support import (
    assert_rows_equal,
    captures,
    executed_plan,
    settings,
    write_tables,
)

SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame written during the test."""
    plans = []

    def with_plan_recording(write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    for method in "save", "parquet":
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_plan_recording(getattr(DataFrameWriter, method)),
        )
    return plans


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (differences.diff_latest_snapshots, 2),
        (history.job_listing_spells, 2),
        (serving.search_open_jobs, 2),
        (merge.reconcile_warehouse, 3),
        (trends.company_hiring_flows, 4),
        (openings.detect_reposts, 4),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_comparisons_run_in_jvm_within_shuffle_limit(spark, sample_data, job, shuffles):
    plan = executed_plan(job(spark, sample_data))
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= shuffles
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_daily_report_pushes_down_date_filters_and_prunes_columns(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(breakdowns.new_jobs_by_title(spark, sample_data))
    read_schemas = dict(
        re.findall(r"EqualTo\(snapshot_date,([\d-]+)\).*ReadSchema: struct<(.*)>", plan)
    )
    assert read_schemas.keys() == {"2024-01-07", "2024-01-08"}
    assert read_schemas["2024-01-07"] == "snapshot_date:date,job_key:string"
    assert "description" not in read_schemas["2024-01-08"]


def test_dedupe_uses_partial_aggregation_before_shuffle(spark, sample_data):
    plan = executed_plan(differences.diff_latest_snapshots(spark, sample_data))
    assert "partial_max_by" in plan.rsplit("Exchange", 1)[1]


def test_html_is_parsed_once_and_never_shuffled(spark, sample_data):
    plan = executed_plan(pages.extract_detail_fields(spark, sample_data))
    after_parse, before_parse = plan.split("MapInArrow")
    assert "Exchange" in after_parse and "Exchange" not in before_parse


def test_join_does_not_recompute_job_keys(spark, sample_data):
    listed_jobs = extract_listed_jobs(
        tables.read_table(spark, sample_data, "listing_pages")
    )
    joined = listed_jobs.join(
        tables.read_table(spark, sample_data, "warehouse_jobs"), "job_key"
    )
    assert executed_plan(joined).count("utm_") == 1


def test_daily_run_reads_only_keys_from_previous_snapshot(
    spark, sample_data, tmp_path, writes
):
    for day_number in 12, 13:
        daily_run_end_to_end(spark, sample_data, date(2024, 3, day_number), tmp_path)
    [diff_plan] = [plan for plan in writes if "LeftAnti" in plan]
    assert "ReadSchema: struct<job_key:string>" in diff_plan
    assert "Window" not in diff_plan


def test_dashboard_scans_both_snapshots_once(spark, sample_data, writes):
    serving.dashboard_refresh(spark, sample_data)
    assert [plan.count("FileScan") for plan in writes] == [2]


def test_edits_are_detected_without_shuffling_descriptions(spark, sample_data, writes):
    differences.field_level_edits(spark, sample_data)
    [diff_plan] = writes
    assert diff_plan.count("- Exchange hashpartitioning") == 2
    assert "sha2(" in diff_plan.rsplit("- Exchange hashpartitioning", 1)[1]


def test_validation_shuffles_full_rows_once(spark, sample_data, writes):
    validate_snapshots(spark, sample_data)
    [full_row_plan] = [plan for plan in writes if "description" in plan]
    after_scan = full_row_plan.split("FileScan")[0]
    assert after_scan.count("Exchange") == 1


def test_grouping_openings_does_not_broadcast_job_keys(spark, tmp_path, writes):
    job_attributes = {"company": "c", "title": "t"}
    jobs = [row | job_attributes for row in captures(0, d1="a", d3="b")] + captures(
        9, d1="cd"
    )
    redirect = {"redirect_id": 1, "from_url": "b", "to_url": "c"}
    data_dir = write_tables(tmp_path, job_snapshots=jobs, url_redirects=[redirect])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        grouped = openings.group_keys_into_openings(spark, data_dir)
    assert not any(
        re.search(r"HashedRelationBroadcastMode\(.*string", plan) for plan in writes
    )
    assert_rows_equal(grouped.select("job_key", "opening_key"), zip("abcd", "aaad"))


def test_follow_chains_uses_skew_join_for_converging_chains(spark, writes):
    edges = spark.range(30_000).selectExpr(
        "id AS node", "IF(id > 0, 0L, -1L) AS target"
    )
    with settings(spark, SMALL_PARTITION_CONF):
        follow_chains(edges)
    assert "skew=true" in writes[1]


def test_connected_components_uses_skew_join_for_high_degree_node(spark, writes):
    skewed_edges = spark.range(1, 60_000).selectExpr(
        "IF(id < 9, id - 1, 0) AS a", "id AS b"
    )
    with settings(spark, SMALL_PARTITION_CONF):
        connected_components(skewed_edges)
    assert "skew=true" in writes[1] and "skew=true" in writes[2]


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_rank_ties_are_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "0 AS week", "1 AS jobs")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(rank_by_count(save(df), ["week"], "jobs", "rank", "id"))
            < 150_000
        )


def test_redirects_to_expired_page_are_spread_across_partitions(spark):
    redirects = spark.range(300_000).selectExpr(
        "string(id) AS from_url", "'expired' AS to_url"
    )
    added_dates = redirects.selectExpr(
        "from_url AS url", "array(DATE'2024-01-01') AS added_on"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_rows(
                openings._collapse_redirect_chains(redirects, added_dates)
            )
            < 150_000
        )


@pytest.mark.parametrize("sizes", [(1, 4000), (4000, 1), (200, 200)])
def test_grid_join_spreads_hot_key_on_either_side_across_partitions(spark, sizes):
    left, right = (
        save(spark.range(n).selectExpr("0 AS k", f"id AS {alias}"))
        for n, alias in zip(sizes, "ab")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = grid_join(left, right, ["k"], ("a", "b"), rows_per_salt=20)
        assert joined.distinct().count() == joined.count() == sizes[0] * sizes[1]
        assert max_partition_rows(joined) < joined.count() / 3
