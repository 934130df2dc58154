from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.plans.daily.store import write_snapshot_store
from boardwatch.sources.dated import completed_days, read_date_partitions, write_days
from boardwatch.sources.formats import FORMATS
from boardwatch.sources.pages import archive_pages, read_pages
from boardwatch.sources.publish import publish, publish_table
from boardwatch.sources.snapshots import (
    EmptySnapshotError,
    MissingSnapshotError,
    read_snapshot_pair,
    record_changes,
    write_snapshot,
)
from boardwatch.sources.tables import SCHEMAS, read_table_on
from boardwatch.sources.versioned import read_latest, write_version
from boardwatch.sources.workspace import new_folder, save_and_count
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    shuffle_sizes,
    write_long_postings,
)

SCHEMA = "snapshot_date DATE, id BIGINT"


def make_failing_df(spark):
    return spark.range(100).select(
        F.expr("IF(id < 99, id, raise_error('stopped')) AS id")
    )


def test_write_snapshot_overwrites_only_target_partition(spark, tmp_path):
    write_snapshot(spark.range(1), tmp_path, day(1))
    write_snapshot(spark.range(5), tmp_path, day(2))
    write_snapshot(spark.range(7, 8), tmp_path, day(2))
    assert_rows_equal(
        read_date_partitions(spark, tmp_path, SCHEMA), [(day(1), 0), (day(2), 7)]
    )


def test_empty_or_failed_write_preserves_existing_snapshot(spark, tmp_path):
    write_snapshot(spark.range(1), tmp_path, day(1))
    for day_number in 1, 2:
        with pytest.raises(EmptySnapshotError):
            write_snapshot(spark.range(0), tmp_path, day(day_number))
        with pytest.raises(Exception, match="stopped"):
            write_snapshot(make_failing_df(spark), tmp_path, day(day_number))
    assert_rows_equal(read_date_partitions(spark, tmp_path, SCHEMA), [(day(1), 0)])
    assert not (tmp_path / f"snapshot_date={day(2)}").exists()


def test_allowed_empty_snapshot_is_used_as_previous_snapshot(spark, tmp_path):
    write_snapshot(spark.range(1), tmp_path, day(1))
    write_snapshot(spark.range(0), tmp_path, day(2), allow_empty=True)
    write_snapshot(spark.range(1), tmp_path, day(3))
    _, previous_df, prev_date = read_snapshot_pair(spark, tmp_path, day(3), SCHEMA)
    assert (previous_df.count(), prev_date) == (0, day(2))


def test_snapshot_pair_skips_incomplete_days_and_reads_only_two_partitions(
    spark, tmp_path
):
    df = frame(spark, SCHEMA, [(day(n), n) for n in (1, 2, 3, 5)])
    write_days(df, tmp_path, unfinished=[day(3)])
    current_df, previous_df, _ = read_snapshot_pair(spark, tmp_path, day(5), SCHEMA)
    assert_rows_equal(current_df, [(day(5), 5)])
    assert_rows_equal(previous_df, [(day(2), 2)])
    assert len(current_df.union(previous_df).inputFiles()) == 2
    _, previous_df, prev_date = read_snapshot_pair(spark, tmp_path, day(1), SCHEMA)
    assert (previous_df.count(), prev_date) == (0, None)
    with pytest.raises(MissingSnapshotError):
        read_snapshot_pair(spark, tmp_path, day(3), SCHEMA)


def test_recording_empty_changes_clears_existing_partition(spark, tmp_path):
    record_changes(spark.range(1), tmp_path, day(1), None)
    record_changes(spark.range(3), tmp_path, day(2), day(1))
    record_changes(spark.range(0), tmp_path, day(2), day(1))
    assert_rows_equal(
        read_date_partitions(spark, tmp_path, f"{SCHEMA}, prev_date DATE"),
        [(day(1), 0, None)],
    )
    assert completed_days(spark, tmp_path) == Calendar([day(1), day(2)])


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_archived_pages_round_trip(spark, tmp_path, fmt):
    fetched_at = datetime(2024, 1, 1, 1, 2, 3, 456789)
    pages = [
        (1, day(1), fetched_at, "", None, "é\r\n\0"),
        (2, day(1), fetched_at, None, 200, None),
    ]
    pages_df = frame(
        spark, SCHEMAS["job_pages"], [*pages, (3, day(2), fetched_at, "u", 200, "")]
    )
    archive_pages(pages_df, tmp_path, fmt)
    assert_rows_equal(
        read_pages(spark, tmp_path, day(1), fmt).select(pages_df.columns), pages
    )
    assert_rows_equal(read_pages(spark, tmp_path, day(9), fmt), [])


@pytest.mark.parametrize("fmt", FORMATS)
def test_publish_replaces_previous_output_and_preserves_values(spark, tmp_path, fmt):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#a",
        "\ufeffé\0",
    ]
    texts += ["\r", "\n", "a\r\nb\r", "\U0001f680" * 40_000]
    rows = [(text, Decimal("-0.05"), day(-738_000), text) for text in texts] + [
        (None,) * 4
    ]
    (tmp_path / "notes.txt").touch()
    publish(spark.range(3), "published", tmp_path, fmt)
    schema = "a STRING, pay DECIMAL(12,2), d DATE, b STRING"
    publish(frame(spark, schema, rows), "published", tmp_path, fmt)
    assert_rows_equal(spark.sql("SELECT * FROM published"), rows)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("publisher", [publish, publish_table])
def test_failed_refresh_leaves_published_data_readable(spark, tmp_path, publisher):
    name = f"by_{publisher.__name__}"
    output_dir = f"{tmp_path}/it's published"
    publisher(spark.range(1), name, output_dir)
    with pytest.raises(Exception, match="stopped"):
        publisher(make_failing_df(spark), name, output_dir)
    assert_rows_equal(spark.table(name), [(0,)])
    assert_rows_equal(publisher(spark.range(5, 6), name, output_dir), [(5,)])
    assert spark.newSession().catalog.tableExists(name) == (publisher is publish_table)


def test_publish_table_refuses_to_overwrite_unrelated_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("kept_by_hand")
    with pytest.raises(ValueError, match="is taken"):
        publish_table(spark.range(2), "kept_by_hand", tmp_path)
    assert_rows_equal(spark.table("kept_by_hand"), [(0,)])


def test_read_table_on_lists_only_requested_partitions(spark, tmp_path):
    pages_df = frame(spark, SCHEMAS["job_pages"], [(n, day(n)) for n in (1, 2, 3)])
    archive_pages(pages_df, f"{tmp_path}/job_pages.parquet")
    pruned_df = read_table_on(spark, tmp_path, "job_pages", [day(2), day(9)])
    assert_rows_equal(pruned_df.select("page_id", "snapshot_date"), [(2, day(2))])
    assert len(pruned_df.inputFiles()) == 1


def test_failed_write_preserves_latest_version(spark, tmp_path):
    assert read_latest(spark, tmp_path) is None
    write_version(spark.range(1), tmp_path)
    with pytest.raises(Exception, match="stopped"):
        write_version(make_failing_df(spark), tmp_path)
    assert_rows_equal(read_latest(spark, tmp_path), [(0,)])
    write_version(read_latest(spark, tmp_path).selectExpr("id + 1 AS id"), tmp_path)
    assert_rows_equal(read_latest(spark, tmp_path), [(1,)])


def test_intermediate_tables_are_written_to_shared_workspace(spark):
    saved_df, count = save_and_count(spark.range(10), F.col("id") < 3)
    workspace_dir = new_folder(spark, "probe").rsplit("/", 1)[0].removeprefix("file:")
    assert (saved_df.count(), count) == (10, 3)
    assert all(workspace_dir in path for path in saved_df.inputFiles())
    assert workspace_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:")
    )


def test_write_snapshot_store_shuffles_history_once(spark, tmp_path):
    data_dir, bytes_per_day = write_long_postings(tmp_path, days=8, jobs=40)
    with shuffle_sizes() as sizes:
        report_df = write_snapshot_store(spark, data_dir)
    assert 8 * bytes_per_day < sum(sizes) < 12 * bytes_per_day
    assert_rows_equal(
        report_df, [(day(n), "written", 40, None, 1000 * n + 40) for n in range(1, 9)]
    )
