"""Test the pages-to-dashboard pipeline and releases under a stable table name. All pages are synthetic."""

import pytest

from boardwatch.plans.dashboard import releases
from boardwatch.plans.dashboard.from_pages import pages_to_dashboard
from boardwatch.plans.dashboard.releases import release_checked_snapshots
from boardwatch.plans.dashboard.serving import dashboard_refresh, search_open_jobs
from boardwatch.plans.dashboard.trends import weekly_tag_demand
from tests.support import (
    assert_rows_equal,
    captures,
    day,
    markers,
    make_timestamp,
    shuffle_sizes,
    write_long_postings,
    write_tables,
)


def page(page_id: int, day_number: int, job_slug: str, salary: str) -> tuple:
    html = f"""<html><h1 class=title>Job</h1><b class=salary>{salary}</b><li class=tag>SQL</li>
        <p class=description>About {job_slug}</p></html>"""
    return (
        page_id,
        day(day_number),
        make_timestamp(day_number),
        f"http://x/{job_slug}",
        200,
        html,
    )


def test_pages_to_dashboard_handles_late_arriving_day(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    all_markers = markers(1, 3, 2)
    page_rows = [
        page(1, 1, "a", "$10"),
        page(2, 2, "b", "n/a"),
        page(3, 3, "a", "$10"),
        page(4, 3, "b", "$30"),
    ]
    data_dir = write_tables(
        tmp_path, job_pages=page_rows, capture_markers=all_markers[:2]
    )
    pages_to_dashboard(spark, data_dir, output=output_dir, table="from_pages")
    write_tables(tmp_path, capture_markers=all_markers[2:])
    pages_to_dashboard(spark, data_dir, day(2), output_dir, "from_pages")
    totals = spark.newSession().table("from_pages").where("dimension = 'total'")
    assert_rows_equal(
        totals.drop("dimension", "label"),
        [(day(1), 1, 1, 10.0), (day(2), 1, 1, None), (day(3), 2, 1, 20.0)],
    )
    board_dir = f"{output_dir}/board"
    by_title = dashboard_refresh(spark, board_dir).where("dimension = 'title'")
    assert_rows_equal(by_title, [("title", "Job", 2, 1, 0, 20.0, 10, 30)])
    assert_rows_equal(
        search_open_jobs(spark, board_dir, "b").select("job_key"), [("http://x/b",)]
    )
    assert_rows_equal(
        weekly_tag_demand(spark, board_dir).select("tag", "jobs"), [("sql", 2)]
    )


def test_serving_table_switches_only_to_validated_and_written_releases(spark, tmp_path):
    def run_release(min_share=0.75):
        return release_checked_snapshots(
            spark, data_dir, min_share, f"{tmp_path}/out", "served"
        )

    def read_live_table():
        return (
            spark.newSession()
            .table("served")
            .select("release_date", "job_key", "is_new")
        )

    all_markers = markers(1, 2, 3, 4, 5)
    rows = captures(0, d1="abcd", d2="abe", d4="ab", d5="af")
    data_dir = write_tables(
        tmp_path, job_snapshots=rows, capture_markers=all_markers[:4]
    )
    assert_rows_equal(
        run_release().drop("salary_sum"),
        [
            (day(1), 4, "published", day(1), 4, 4),
            (day(2), 3, "published", day(2), 3, 1),
            (day(3), 0, "refused", day(2), 3, 1),
            (day(4), 2, "refused", day(2), 3, 1),
        ],
    )
    files_before = set(tmp_path.glob("out/releases/*/*.parquet"))
    write_tables(tmp_path, capture_markers=all_markers[4:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(releases, "write_days", lambda *_: 1 / 0)
        run_release()
    assert_rows_equal(
        read_live_table(),
        [(day(2), "a", False), (day(2), "b", False), (day(2), "e", True)],
    )
    run_release()
    assert_rows_equal(read_live_table(), [(day(5), "a", False), (day(5), "f", True)])
    files_after = set(tmp_path.glob("out/releases/*/*.parquet"))
    assert run_release().count() == 5
    assert files_before < files_after == set(tmp_path.glob("out/releases/*/*.parquet"))
    assert (
        run_release(min_share=0.5)
        .where("status = 'published' AND live_jobs > 0")
        .count()
        == 4
    )


def test_existing_job_details_are_shuffled_once(spark, tmp_path):
    data_dir, bytes_per_day = write_long_postings(tmp_path, days=8, jobs=40)
    with shuffle_sizes() as shuffle_bytes:
        report = release_checked_snapshots(spark, data_dir, table="long_postings")
    assert 8 * bytes_per_day < sum(shuffle_bytes) < 12 * bytes_per_day
    assert_rows_equal(
        report.select("live_date", "live_jobs", "new_jobs"),
        [(day(n), 40, 40 if n == 1 else 0) for n in range(1, 9)],
    )
