"""Test approximate metrics against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from boardwatch.operators.bloom import (
    build_bloom_filter,
    filter_definitely_absent,
    extend_bloom_filter,
)
from boardwatch.operators.sketches import find_frequent_values
from boardwatch.plans.dashboard import estimates
from boardwatch.plans.sql import CAPTURE_DAYS
from boardwatch.sources.workspace import save
from tests.support import (
    assert_rows_equal,
    captures,
    day,
    markers,
    rows_of,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    distinct_by_period = {}
    snapshots = run_sql(
        data_dir, "SELECT snapshot_date, job_key, company FROM job_snapshots"
    )
    for date, key, company in rows_of(snapshots):
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("all", None),
        ):
            keys, companies = distinct_by_period.setdefault(period, (set(), set()))
            keys.add(key)
            companies.add(company)
    actual = {
        row[:2]: row[2:]
        for row in rows_of(estimates.approx_distinct_jobs(spark, data_dir))
    }
    assert actual == {
        period: pytest.approx([len(values - {None}) for values in value_sets], rel=0.03)
        for period, value_sets in distinct_by_period.items()
    }


def test_approx_quartiles_are_observed_salaries_within_rank_tolerance(spark, data_dir):
    query = f"""WITH {CAPTURE_DAYS}
        SELECT snapshot_date, seniority, list(salary ORDER BY salary)
        FROM jobs WHERE salary > 0 GROUP BY ALL"""
    salaries_by_group = {row[:2]: row[2] for row in rows_of(run_sql(data_dir, query))}
    for *group, job_count, p25, p50, p75 in rows_of(
        estimates.approx_salary_quantiles(spark, data_dir)
    ):
        salaries = salaries_by_group.pop(tuple(group))
        assert job_count == len(salaries)
        for q, value in (0.25, p25), (0.5, p50), (0.75, p75):
            assert value in salaries
            assert bisect_left(salaries, value) <= (q + 0.01) * job_count
            assert bisect_right(salaries, value) >= (q - 0.01) * job_count
    assert not salaries_by_group


def test_finds_frequent_values_and_excludes_rare_values(spark, data_dir):
    snapshots = run_sql(data_dir, "SELECT company, title, location FROM job_snapshots")
    row_count = snapshots.num_rows
    cells = (cell for row in snapshots.to_pylist() for cell in row.items())
    counts = Counter(cell for cell in cells if None not in cell)
    actual = {
        row[:2]: row[2]
        for row in rows_of(estimates.approx_frequent_values(spark, data_dir))
    }
    assert {
        value for value, count in counts.items() if count >= 0.005 * row_count
    } <= set(actual)
    for value, estimate in actual.items():
        assert counts[value] >= 0.0025 * row_count
        assert abs(estimate - counts[value]) <= 0.001 * row_count


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr("IF(id % 200 = 0, 'often', string(id)) AS v")
    [(_, label, estimate)] = rows_of(
        find_frequent_values(df, ["v"], min_share=0.005, tolerance=0.001)
    )
    assert (label, estimate) == ("often", pytest.approx(2000, abs=400))


def test_approx_never_seen_jobs_has_perfect_precision_and_high_recall(spark, data_dir):
    query = f"""WITH {CAPTURE_DAYS} SELECT job_key, page_id, title, company FROM open_jobs o
        ANTI JOIN job_snapshots s ON s.job_key = o.job_key AND s.snapshot_date < o.snapshot_date"""
    exact = set(rows_of(run_sql(data_dir, query)))
    actual = rows_of(estimates.approx_never_seen_jobs(spark, data_dir))
    assert set(actual) <= exact
    assert len(set(actual)) == len(actual) >= 0.99 * len(exact)


def test_bloom_filter_is_compact_with_bounded_false_positive_rate(spark):
    bloom_filter = build_bloom_filter(spark.range(100_000), "id", capacity=100_000)
    absent = filter_definitely_absent(spark.range(200_000), "id", bloom_filter)
    min_id, count = absent.selectExpr("min(id)", "count(*)").first()
    assert bloom_filter.count() < 4000
    assert min_id >= 100_000
    assert count >= 99_900


def test_bloom_filter_maintains_false_positive_rate_when_extended(spark):
    bloom_filter = build_bloom_filter(spark.range(1000), "id", capacity=1000)
    for key_count in 1500, 2000, 2000, 5000, 30_000:
        bloom_filter = save(
            extend_bloom_filter(bloom_filter, spark.range(key_count), "id")
        )
    absent = filter_definitely_absent(spark.range(40_000), "id", bloom_filter)
    min_id, count = absent.selectExpr("min(id)", "count(*)").first()
    assert bloom_filter.select("capacity").distinct().count() == 4
    assert min_id >= 30_000
    assert count >= 9_950


@pytest.mark.parametrize(
    "job", [estimates.approx_distinct_jobs, estimates.approx_never_seen_jobs]
)
def test_stored_sketch_preserves_results_after_old_captures_are_deleted(
    spark, tmp_path, job
):
    rows = captures(0, d1="abx", d2="bc", d3="cd", d4="abcde")

    def write_date_range(first_day: int, last_day: int) -> str:
        rows_in_range = [
            row
            for row in rows
            if day(first_day) <= row["snapshot_date"] <= day(last_day)
        ]
        range_dir = tmp_path / f"{first_day}-{last_day}"
        return write_tables(
            range_dir, job_snapshots=rows_in_range, capture_markers=markers(1, 2, 3, 4)
        )

    job(spark, write_date_range(1, 2), tmp_path / "summary")
    incremental_result = job(
        spark, write_date_range(2, 4), tmp_path / "summary", since=day(2)
    )
    assert_rows_equal(incremental_result, rows_of(job(spark, write_date_range(1, 4))))
