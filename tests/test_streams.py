"""Streaming tests for out-of-order input, checkpoint recovery and micro-batch replay."""

from functools import partial

import pytest

from boardwatch.days import Calendar
from boardwatch.operators.dedupe import last_rows
from boardwatch.plans.daily.run import DailyRun
from boardwatch.streaming import changes, daily, fetches, sightings, sql
from boardwatch.streaming.batches import BatchTable, DatedBatchTable, drain
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    frame,
    markers,
    rows_of,
    run_sql,
    write_tables,
)

STREAMS = [
    (daily, "incremental_daily_run", ["capture_markers"], sql.ADDED_AND_REMOVED_JOBS),
    (sightings, "stream_job_expiry", ["job_snapshots"], sql.SIGHTING_SESSIONS),
    (changes, "stream_current_jobs", ["logged_changes"], sql.CURRENT_JOBS),
    (changes, "stream_change_counts", ["logged_changes"], sql.CHANGES_BY_COUNTRY),
    (fetches, "stream_fetch_windows", ["job_pages"], sql.FETCH_WINDOWS),
    (
        fetches,
        "stream_listing_detail_match",
        ["listing_pages", "job_pages"],
        sql.LISTING_DETAIL_MATCHES,
    ),
]


def drain_and_fail(stream, handle, checkpoint):
    """Run the stream and fail after a batch's output is written but before it is committed."""

    def handle_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise RuntimeError("power cut")

    drain(stream, handle_and_fail, checkpoint)


def run_incrementally(spark, base_dir, module, function_name, streamed_tables):
    """Write the streamed tables in three chunks; yield the result after the first and last."""
    tables = generate_edge_case_tables(seed=2)
    static_tables = {
        table: rows for table, rows in tables.items() if table not in streamed_tables
    }
    first_chunk, *remaining_chunks = (
        {table: tables[table][n::3] for table in streamed_tables} for n in range(3)
    )
    data_dir = write_tables(base_dir, **static_tables, **first_chunk)
    run = partial(
        getattr(module, function_name),
        spark,
        data_dir,
        output=f"{base_dir}/out",
        files_per_batch=1,
    )
    yield run()
    for chunk in remaining_chunks:
        write_tables(base_dir, **chunk)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(module, "drain", drain_and_fail)
        run()
    yield run()


@pytest.mark.parametrize(
    ("module", "name", "streamed", "statement"),
    STREAMS,
    ids=[case[1] for case in STREAMS],
)
def test_stream_matches_sql_despite_out_of_order_batches_and_failures(
    spark, tmp_path, module, name, streamed, statement
):
    _, result_df = run_incrementally(spark, tmp_path, module, name, streamed)
    assert_matches_sql(result_df, tmp_path, statement)


def assert_emitted_once(emitted_rows, data_dir):
    statement = (
        "SELECT job_key, page_id, snapshot_date, title, company FROM job_snapshots"
    )
    snapshot_rows = rows_of(run_sql(data_dir, f"{statement} WHERE job_key IS NOT NULL"))
    assert set(emitted_rows) <= set(snapshot_rows)
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in snapshot_rows}
    )


def test_first_seen_job_is_emitted_once_and_never_updated(spark, tmp_path):
    runs = run_incrementally(
        spark, tmp_path, sightings, "stream_first_seen_jobs", ["job_snapshots"]
    )
    initial_rows, final_rows = map(rows_of, runs)
    assert set(initial_rows) < set(final_rows)
    assert_emitted_once(final_rows, tmp_path)


def test_stream_accepts_single_file_source(spark, sample_data):
    first_seen_df = sightings.stream_first_seen_jobs(spark, sample_data)
    assert_emitted_once(rows_of(first_seen_df), sample_data)


def test_capture_markers_are_not_reprocessed(spark, tmp_path, monkeypatch):
    runs = []
    monkeypatch.setattr(
        DailyRun, "run_days", lambda _, pages, days: runs.append(list(days))
    )
    for new_markers in markers(1, 3, 3), None, markers(2):
        data_dir = write_tables(
            tmp_path, **({"capture_markers": new_markers} if new_markers else {})
        )
        daily.incremental_daily_run(spark, data_dir, f"{tmp_path}/out")
    assert runs == [[day(1), day(3)], [day(2)]]


def test_batch_table_compacts_and_is_idempotent_on_replay(spark, tmp_path):
    schema = "k INT, v INT"
    deduplicate = partial(last_rows, keys=["k"], order_by=["v"])
    table = BatchTable(spark, tmp_path, schema, deduplicate, compact_every=2)
    assert_rows_equal(table.read(), [])
    for batch_id in 0, 1, 1, 2, 3, 4, 4:
        table.add(frame(spark, schema, [(batch_id % 3, batch_id)]), batch_id)
    assert_rows_equal(table.read(), [(0, 3), (1, 4), (2, 2)])
    assert_rows_equal(table.read(before=3), [(0, 0), (1, 1), (2, 2)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "through=3",
        "batch=4",
    }


def test_dated_batch_table_compacts_and_prunes_partitions(spark, tmp_path):
    schema = "day DATE, n INT"
    table = DatedBatchTable(spark, tmp_path, schema, "day", lambda df: df.distinct(), 4)
    for batch_id in sorted([*range(40), 16, 39]):
        table.add(frame(spark, schema, [(day(batch_id % 4), batch_id)]), batch_id)
    partition_df = table.read(Calendar([day(0)]))
    assert_rows_equal(
        partition_df, [(day(0), batch_id) for batch_id in range(0, 40, 4)]
    )
    assert sorted(path.split("/")[-3:-1] for path in partition_df.inputFiles()) == [
        [f"on={day(0)}", subdir]
        for subdir in ("batch=28", "batch=32", "batch=36", "through=27")
    ]
    assert table.read().count() == 40
    assert table.read(before=20).count() == 20
