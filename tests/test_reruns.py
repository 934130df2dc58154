"""Test reruns, late-arriving data and corrections in stateful jobs. All pages are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from boardwatch.days import Calendar
from boardwatch.operators.diff import ALL_KINDS
from boardwatch.operators.extract import Tag
from boardwatch.plans.changes.history import job_version_history
from boardwatch.plans.changes.merged import merge_stored_histories
from boardwatch.plans.changes.recorded import compact_change_log
from boardwatch.plans.changes.sql import VERSION_HISTORY
from boardwatch.plans.daily.run import DailyConfig, DailyRun, daily_run_end_to_end
from boardwatch.plans.daily.store import write_snapshot_store
from boardwatch.plans.extraction.exports import ingest_export_files
from boardwatch.plans.quality.records import validate_snapshots
from boardwatch.plans.warehouse.merge import upsert_warehouse_jobs
from boardwatch.sources.dated import completed_days
from boardwatch.sources.snapshots import EmptySnapshotError
from boardwatch.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    captures,
    day,
    frame,
    markers,
    make_timestamp,
    rows_of,
    write_tables,
)

HEADING_CONFIG = DailyConfig(
    {"heading": Tag("h1")}, "heading STRING", {}, ALL_KINDS, "heading_counts"
)


def page(
    page_id: int,
    day_number: int,
    job_slug: str,
    heading: str = "Job",
    status: int = 200,
) -> tuple:
    html = f"<html><h1>{heading}</h1></html>"
    return (
        page_id,
        day(day_number),
        make_timestamp(day_number),
        f"http://x/{job_slug}",
        status,
        html,
    )


def files_by_day(root: Path) -> dict[int, set]:
    return {
        int(partition.name[-2:]): set(partition.iterdir())
        for partition in root.glob("snapshot_date=*")
    }


def get_rewritten_days(root: Path, files_before: dict[int, set]) -> set[int]:
    return {
        n for n, files in files_by_day(root).items() if files != files_before.get(n)
    }


def test_late_arriving_day_rewrites_only_its_own_and_next_partition(spark, tmp_path):
    page_rows = [
        page(1, 1, "a"),
        page(2, 2, "a", "Edited"),
        page(3, 2, "b"),
        page(4, 3, "b"),
    ]
    pages = frame(spark, SCHEMAS["job_pages"], [*page_rows, page(5, 4, "c")])
    run = DailyRun(spark, tmp_path, HEADING_CONFIG)
    run.run_days(pages, Calendar(map(day, (1, 3, 4))))
    files_before = files_by_day(tmp_path / "changes")
    run.run_day(pages, day(2))
    assert get_rewritten_days(tmp_path / "changes", files_before) == {2, 3}
    assert_rows_equal(
        spark.table("heading_counts"),
        [(day(1), 1, 0, 0), (day(2), 1, 0, 1), (day(3), 0, 1, 0), (day(4), 1, 1, 0)],
    )


@pytest.mark.parametrize(("landed_again", "redone"), [([], {1}), (markers(1), {1, 2})])
def test_rerun_rewrites_next_partition_only_after_correction(
    spark, tmp_path, landed_again, redone
):
    page_rows = [page(1, 1, "a"), page(2, 2, "b")]
    data_dir = write_tables(
        tmp_path, job_pages=page_rows, capture_markers=markers(1, 2)
    )
    daily_run_end_to_end(spark, data_dir, output=tmp_path)
    files_before = files_by_day(tmp_path / "changes")
    write_tables(tmp_path, capture_markers=landed_again)
    daily_run_end_to_end(spark, data_dir, day(1), tmp_path)
    assert get_rewritten_days(tmp_path / "changes", files_before) == redone


def test_retry_after_partial_failure_propagates_correction_to_next_day(spark, tmp_path):
    page_rows = [page(1, 1, "a"), page(2, 2, "a"), page(3, 2, "b")]
    data_dir = write_tables(
        tmp_path, job_pages=page_rows, capture_markers=markers(1, 2)
    )
    daily_run_end_to_end(spark, data_dir, output=tmp_path)
    write_tables(tmp_path, job_pages=[page(4, 1, "b")], capture_markers=markers(1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DailyRun, "record", lambda *_: 1 / 0)
        daily_run_end_to_end(spark, data_dir, day(1), tmp_path)
    new_jobs = daily_run_end_to_end(spark, data_dir, day(1), tmp_path)
    assert_rows_equal(new_jobs.select("snapshot_date"), [(day(1),), (day(1),)])


def test_day_without_valid_pages_is_rejected_until_recaptured(spark, tmp_path):
    truncated = (*page(4, 1, "a")[:-1], "<html><h1>")
    invalid_pages = [
        page(1, 1, "a", status=500),
        page(2, 1, "a", status=None),
        page(3, 1, "a b"),
        truncated,
    ]
    run = DailyRun(spark, tmp_path, HEADING_CONFIG)
    with pytest.raises(EmptySnapshotError):
        run.run_day(frame(spark, SCHEMAS["job_pages"], invalid_pages * 2), day(1))
    reasons = [(1, "http_error"), (2, "no_answer"), (3, "bad_url"), (4, "cut_off")]
    assert_rows_equal(run.quarantine().select("page_id", "reason"), reasons)
    assert_rows_equal(run.snapshots(), [])
    run.run_day(frame(spark, SCHEMAS["job_pages"], [page(5, 1, "a")]), day(1))
    assert_rows_equal(run.quarantine(), [])
    assert_rows_equal(run.snapshots(), [(day(1), "http://x/a", 5, "Job")])


def test_run_date_requires_capture_marker(spark, tmp_path):
    page_rows = [page(1, 1, "a"), page(2, 2, "b")]
    data_dir = write_tables(tmp_path, job_pages=page_rows, capture_markers=markers(1))
    new_jobs = daily_run_end_to_end(spark, data_dir, day(1))
    assert_rows_equal(
        new_jobs.select("snapshot_date", "job_key"), [(day(1), "http://x/a")]
    )
    with pytest.raises(ValueError, match="not marked"):
        daily_run_end_to_end(spark, data_dir, day(2))


def test_empty_snapshot_is_written_only_if_allowed(spark, tmp_path):
    rows = captures(0, d1="a", d3="a")
    data_dir = write_tables(
        tmp_path, job_snapshots=rows, capture_markers=markers(1, 2, 3)
    )
    for allow_empty, status in (False, "refused"), (True, "written"):
        report = write_snapshot_store(spark, data_dir, tmp_path / "store", allow_empty)
        assert rows_of(report)[1] == (day(2), status, 0, None, None)
        assert (day(2) in completed_days(spark, tmp_path / "store")) == allow_empty


def test_incremental_history_handles_new_late_and_corrected_days(spark, tmp_path):
    all_markers = markers(1, 3, 4, 5, 2, 3)
    batches = [
        (captures(0, d1="ab", d3="a"), all_markers[:2]),
        (captures(10, d4="ab", d5="bc"), all_markers[2:4]),
        (captures(20, d2="bd"), all_markers[4:5]),
        (captures(30, d3="b"), all_markers[5:]),
        ([], []),
    ]
    for rows, batch_markers in batches:
        data_dir = write_tables(
            tmp_path, job_snapshots=rows, capture_markers=batch_markers
        )
        history = job_version_history(spark, data_dir, tmp_path / "history")
        assert_matches_sql(history, data_dir, VERSION_HISTORY)
    assert len(list((tmp_path / "history").glob("version=*"))) == 4


def test_compaction_clears_stored_month_with_no_net_changes(spark, tmp_path):
    for n, change_type in (1, "added"), (2, "removed"):
        entry = dict(
            change_id=n, snapshot_date=day(n), job_key="a", change_type=change_type
        )
        compact_change_log(
            spark, write_tables(tmp_path, logged_changes=[entry]), tmp_path / "net"
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/net"), [])


def test_history_merge_is_idempotent_and_source_switch_adds_no_jobs(spark, tmp_path):
    url_a, url_b = "http://x/a", "http://x/b"
    data_dir = write_tables(
        tmp_path,
        logged_changes=[
            dict(change_id=1, snapshot_date=day(1), job_key=url_a, change_type="added")
        ],
        export_lines=[
            (1, "f", f"{day(2)},{url_a},Job"),
            (2, "f", f"2024-02-30,{url_b},"),
            (3, "f", None),
        ],
        job_snapshots=captures(0, d3=[url_a], d4=[url_b], d6=[url_b]),
        scraped_jobs=[(1, day(4), "HTTP://X/a?ref=1")],
        job_pages=[page(1, 5, "b"), page(2, 5, "a", status=500)],
        capture_markers=markers(3, 4, 5),
    )
    merge_stored_histories(spark, data_dir, tmp_path)
    assert_rows_equal(
        merge_stored_histories(spark, data_dir, tmp_path),
        [
            (day(1), None, url_a, "added", "log"),
            (day(5), day(4), url_a, "removed", "pages"),
            (day(5), day(4), url_b, "added", "pages"),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/history").count() == 5


def test_warehouse_upsert_is_idempotent(spark, awkward_data, tmp_path):
    first_run = upsert_warehouse_jobs(spark, awkward_data, tmp_path)
    assert {row[-1] for row in rows_of(first_run)} == {
        "inserted",
        "updated",
        "closed",
        "kept",
    }
    second_run = upsert_warehouse_jobs(spark, awkward_data, tmp_path)
    assert_rows_equal(second_run, [(*row[:-1], "kept") for row in rows_of(first_run)])


def test_export_ingestion_is_idempotent_and_quarantine_preserves_raw_lines(
    spark, awkward_data, tmp_path
):
    ingest_export_files(spark, awkward_data, tmp_path)
    report = ingest_export_files(spark, awkward_data, tmp_path)
    stored = spark.read.parquet(f"{tmp_path}/snapshots").select("line_id")
    assert_rows_equal(
        stored, rows_of(report.where("status = 'loaded'").select("line_id"))
    )
    rejected = report.where("status IN ('malformed', 'invalid')").select(
        "line_id", "status"
    )
    raw_lines = read_table(spark, awkward_data, "export_lines").join(
        rejected, "line_id"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), rows_of(raw_lines))


def test_validation_routes_each_capture_once_to_clean_output_or_quarantine(
    spark, awkward_data, tmp_path
):
    quarantined = validate_snapshots(spark, awkward_data, tmp_path).select("page_id")
    clean = spark.read.parquet(f"{tmp_path}/captures/verdict=clean").select("page_id")
    source_ids = (
        read_table(spark, awkward_data, "job_snapshots").select("page_id").distinct()
    )
    assert_rows_equal(clean.union(quarantined), rows_of(source_ids))


def test_revalidating_range_clears_its_quarantine_and_preserves_other_dates(
    spark, tmp_path
):
    rows = [
        row | {"title": "Job", "company": "Acme"} for row in captures(0, d1="a", d2="b")
    ]
    data_dir = write_tables(tmp_path, job_snapshots=rows + rows[1:] * 25_000)
    assert validate_snapshots(spark, data_dir, tmp_path).count() == 2
    write_tables(tmp_path, companies=[("Acme",)])
    assert_rows_equal(validate_snapshots(spark, data_dir, tmp_path, start=day(2)), [])
    stored = spark.read.parquet(f"{tmp_path}/captures").select("job_key", "verdict")
    assert_rows_equal(stored, [("a", "quarantine"), ("b", "clean")])
