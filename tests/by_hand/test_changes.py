from boardwatch.plans.changes import differences, history, recorded
from boardwatch.plans.daily.store import read_snapshot_pairs
from boardwatch.plans.warehouse.merge import reconcile_warehouse
from tests.by_hand.rows import entry, fields, job, present, url
from tests.support import assert_rows_equal, day, markers, make_timestamp

# Job a is edited, b moves to key c, and d is unchanged.
EDITS = [job(1, "a", title="Old"), job(1, "b", title="B"), job(1, "d")]
EDITS += [job(3, "a", title=""), job(3, "c", title="B"), job(3, "d")]
JOB_PRESENCE = present(d1="ab", d2="a", d5="ac", d6="bc")
LOG = [
    entry(1, 1, "a", "added", after="A"),
    entry(2, 2, "a", "removed", before="A"),
    entry(9, 2, "a", "changed", before="A", after="B"),
    entry(3, 3, "a", "removed", before="A"),
    entry(4, 1, "b", "changed", before="A", after="B"),
    entry(5, 2, "b", "added", after="C"),
    entry(6, 3, "b", "ADDED"),
]


def test_diff_latest_snapshots(run):
    assert_rows_equal(
        run(differences.diff_latest_snapshots, EDITS),
        [
            (day(3), day(1), "a", "changed", ["title"], fields("Old"), fields("")),
            (day(3), day(1), "b", "removed", [], fields("B"), None),
            (day(3), day(1), "c", "added", [], None, fields("B")),
        ],
    )


def test_keyless_diff_reports_edits_as_new_and_ignores_moves(run):
    assert_rows_equal(
        run(differences.new_rows_without_key, EDITS), [("", None, None, None, None)]
    )
    by_composite_key = run(differences.new_jobs_by_composite_key, EDITS)
    expected = [(day(1), "a"), (day(1), "b"), (day(1), "d"), (day(3), "a")]
    assert_rows_equal(by_composite_key.select("snapshot_date", "job_key"), expected)


def test_empty_snapshot_with_capture_marker_removes_all_jobs(run):
    assert_rows_equal(
        run(
            differences.count_daily_changes,
            [*EDITS, job(5, "d")],
            capture_markers=markers(1, 3, 4, 5, 6),
        ),
        [
            (day(1), 3, 0, 0, 3),
            (day(3), 1, 1, 1, 3),
            (day(4), 0, 3, 0, 0),
            (day(5), 1, 0, 0, 1),
        ],
    )


def test_whitespace_only_changes_are_cosmetic(run):
    titles = [
        (1, "a", "A b"),
        (1, "b", None),
        (1, "c", "C"),
        (2, "a", "A\xa0b"),
        (2, "b", " "),
        (2, "c", "c"),
        (3, "a", "A\xa0b"),
    ]
    rows = [
        dict(snapshot_date=day(n), url=url(key), title=title)
        for n, key, title in titles
    ]
    assert_rows_equal(
        run(differences.diff_scraped_records, scraped_jobs=rows),
        [
            *((day(1), url(key), "added") for key in "abc"),
            *((day(2), url(key), "cosmetic") for key in "ab"),
            (day(2), url("c"), "changed"),
            *((day(3), url(key), "removed") for key in "bc"),
        ],
    )


def test_diff_any_keyed_table(run):
    events = [
        (1, make_timestamp(1), 7, "view", float("nan")),
        (2, make_timestamp(2), 7, "view", float("nan")),
    ]
    events += [
        (4, make_timestamp(3, 1), 7, "view", 1.0),
        (3, make_timestamp(3, 2), 7, "buy", 1.0),
        (5, make_timestamp(4), None),
    ]
    assert_rows_equal(
        run(differences.diff_any_keyed_table, events=events),
        [
            (day(1), None, 7, "added", None, "view"),
            (day(3), day(2), 7, "changed", "view", "buy"),
        ],
    )


def test_field_and_tag_edits(run):
    rows = [
        job(1, "a", salary=5, description="x" * 40_000, tags=["SQL", "go"]),
        job(2, "a", posted_date=day(1), tags=[" sql", None, "R", "r"]),
        job(3, "a", posted_date=day(1), description="", tags=["r", "sql", ""]),
        job(1, "b", title="Before an absence"),
        job(3, "b", tags=["new"]),
    ]
    assert_rows_equal(
        run(differences.field_level_edits, rows),
        [
            (day(2), "a", "salary", "5.00", None),
            (day(2), "a", "posted_date", None, "2024-01-01"),
            (day(2), "a", "description", "x" * 40_000, None),
            (day(3), "a", "description", None, ""),
        ],
    )
    assert_rows_equal(run(differences.tag_edits, rows), [(day(2), "a", ["r"], ["go"])])


def test_listing_spells_and_returning_jobs(run):
    assert_rows_equal(
        run(history.job_listing_spells, JOB_PRESENCE),
        [
            ("a", 1, day(1), day(5), 3, day(6), None),
            ("b", 1, day(1), day(1), 1, day(2), None),
            ("b", 2, day(6), day(6), 1, None, 4),
            ("c", 1, day(5), day(6), 2, None, None),
        ],
    )
    assert_rows_equal(
        run(history.first_time_and_returning_jobs, JOB_PRESENCE),
        [
            (day(1), 2, 0, None, 2),
            (day(2), 0, 0, None, 2),
            (day(5), 1, 0, None, 3),
            (day(6), 0, 1, 5.0, 3),
        ],
    )


def test_previous_snapshot_requires_capture_marker(run):
    pairs = run(
        read_snapshot_pairs,
        present(d1="a", d7="b", d8="c"),
        capture_markers=markers(1, 8),
    )
    assert_rows_equal(
        pairs.drop("page_id", "title"),
        [
            (day(1), "current", day(1), "a"),
            (day(8), "previous", day(1), "a"),
            (day(8), "current", day(8), "c"),
        ],
    )


def test_change_log_audit_reports_each_violation_type(run):
    assert_rows_equal(
        run(recorded.audit_change_log, logged_changes=LOG),
        [
            (3, day(3), "a", "before_mismatch", 9),
            (4, day(1), "b", "not_open", None),
            (5, day(2), "b", "added_while_open", 4),
            (6, day(3), "b", "unknown_type", 5),
        ],
    )


def test_replay_uses_latest_version_of_log_entry(run):
    replayed_jobs = run(
        recorded.replay_change_log,
        arguments=[[day(0), day(2), day(3)]],
        logged_changes=LOG,
    )
    assert_rows_equal(
        replayed_jobs.select("as_of", "job_key", "title"),
        [(day(2), "a", "B"), (day(2), "b", "C")],
    )


def test_reconciliation_uses_snapshot_as_of_update_date(run):
    warehouse_records = [("a", "Old", 2), ("b", "b", 9), ("c", "B", 2)]
    rows = [
        dict(job_key=key, title=title, updated_on=day(n))
        for key, title, n in warehouse_records
    ]
    assert_rows_equal(
        run(reconcile_warehouse, EDITS, warehouse_jobs=rows),
        [
            ("a", day(1), "matches", []),
            ("b", day(1), "differs", ["title"]),
            ("c", None, "no_source", []),
        ],
    )
