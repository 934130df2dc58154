import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardwatch.days import Calendar
from boardwatch.operators.dedupe import dedupe_snapshot, last_rows
from boardwatch.operators.diff import (
    ALL_KINDS,
    diff_history,
    diff_snapshots,
    flag_new_items,
    find_new_items,
)
from boardwatch.operators.spells import build_presence_spells
from boardwatch.operators.summarize import daily_change_counts
from boardwatch.operators.versions import build_versions, extend_versions
from boardwatch.sources.workspace import save
from tests.support import assert_rows_equal, day, frame, rows_of

# Day 3 was not captured, day 5 is empty, "e" was captured twice and "d" reappears after removal.
CALENDAR = Calendar(map(day, (1, 2, 4, 5)))
CAPTURES = [
    (day(1), "a", 1, "Berlin", 100),
    (day(1), "b", 2, None, 120),
    (day(1), "c", 3, "Lima", None),
    (day(1), "d", 4, "Oslo", 90),
    (day(2), "a", 5, "Berlin", 110),
    (day(2), "b", 6, "Remote", 120),
    (day(2), "c", 7, "Lima", None),
    (day(2), "e", 9, "Rome", None),
    (day(2), "e", 8, "Rome", 20),
    (day(4), "a", 11, "Berlin", 110),
    (day(4), "d", 12, "Oslo", 90),
]
FIELDS = ["place", "pay"]


@pytest.fixture
def snapshots(spark):
    schema = "snapshot_date DATE, id STRING, page_id INT, place STRING, pay INT"
    return dedupe_snapshot(frame(spark, schema, CAPTURES), ["id"])


def on(snapshots, date):
    return snapshots.where(Calendar([date]).holds())


def test_dedupe_keeps_entire_latest_row_including_nulls(snapshots):
    assert_rows_equal(snapshots.where("id = 'e'"), [(day(2), "e", 9, "Rome", None)])


def test_dedupe_keeps_key_with_null_ordering_value(spark):
    df = frame(spark, "id INT, at INT, v INT", [(1, None, 7), (2, None, 8), (2, 0, 9)])
    assert_rows_equal(
        last_rows(df, ["id"], ["at"], n=F.count("*")), [(1, None, 7, 1), (2, 0, 9, 2)]
    )


def test_diff_history_handles_missing_day_reappearing_job_and_empty_day(snapshots):
    changes = diff_history(snapshots, CALENDAR, ["id"], FIELDS)
    assert_rows_equal(
        changes.drop("before_row", "after_row"),
        [
            *((day(1), None, key, "added", []) for key in "abcd"),
            (day(2), day(1), "a", "changed", ["pay"]),
            (day(2), day(1), "b", "changed", ["place"]),
            (day(2), day(1), "d", "removed", []),
            (day(2), day(1), "e", "added", []),
            (day(4), day(2), "d", "added", []),
            *((day(4), day(2), key, "removed", []) for key in "bce"),
            *((day(5), day(4), key, "removed", []) for key in "ad"),
        ],
    )
    counts = [(1, 4, 0, 0), (2, 1, 1, 2), (4, 1, 3, 0), (5, 0, 2, 0), (6, 0, 0, 0)]
    assert_rows_equal(
        daily_change_counts(changes, CALENDAR | [day(6)]),
        [(day(n), *rest) for n, *rest in counts],
    )


def test_presence_spells_end_on_absence_but_span_uncaptured_days(snapshots):
    spells = build_presence_spells(
        snapshots.drop("page_id", "place"), CALENDAR - [day(5)], ["id"]
    )
    assert_rows_equal(
        spells.where("id IN ('a', 'd')"),
        [
            ("a", 1, day(1), day(4), 3, None, 100),
            ("d", 1, day(1), day(1), 1, day(2), 90),
            ("d", 2, day(4), day(4), 1, None, 90),
        ],
    )


def test_only_additions_are_reported_by_default(snapshots):
    added = diff_snapshots(on(snapshots, day(2)), on(snapshots, day(1)), ["id"], FIELDS)
    assert_rows_equal(added, [("e", "added", [], None, {"place": "Rome", "pay": None})])


def test_column_names_may_contain_spaces_or_be_keywords(snapshots):
    renamed = snapshots.withColumnsRenamed(
        {"id": "item id", "place": "from", "pay": "pay/year"}
    )
    deduped = dedupe_snapshot(renamed, ["item id"])
    changes = diff_history(
        deduped, CALENDAR, ["item id"], ["from", "pay/year"], ["changed"]
    )
    assert_rows_equal(
        changes.select("item id", "changed_fields"),
        [("a", ["pay/year"]), ("b", ["from"])],
    )


def test_rejects_unknown_change_type(snapshots):
    with pytest.raises(ValueError, match="deleted"):
        diff_snapshots(snapshots, snapshots, ["id"], FIELDS, ["deleted"])


def test_new_item_detection_is_null_safe(spark):
    schema = "a STRING, b STRING"
    previous = frame(spark, schema, [("x", None), ("x", None), (None, None)])
    current = frame(spark, schema, [("x", None), (None, "x"), (None, "x"), ("x", "")])
    assert_rows_equal(
        find_new_items(current, previous, ["a", "b"]),
        [(None, "x"), (None, "x"), ("x", "")],
    )
    assert_rows_equal(find_new_items(current, previous), [(None, "x"), ("x", "")])
    assert_rows_equal(
        flag_new_items(current, previous, ["b"]),
        [("x", None, False), (None, "x", True), (None, "x", True), ("x", "", True)],
    )


STATES = st.dictionaries(
    st.sampled_from(["a", "b", "", None]), st.sampled_from([0, 1, None])
)
HISTORIES = st.tuples(*[STATES] * len(CALENDAR))
HYPOTHESIS_SETTINGS = settings(max_examples=6, deadline=None, database=None)


def make_history_df(spark, history):
    rows = [
        (date, *item)
        for date, state in zip(CALENDAR, history)
        for item in state.items()
    ]
    return frame(spark, "snapshot_date DATE, id STRING, v INT", rows)


@HYPOTHESIS_SETTINGS
@given(HISTORIES)
def test_change_log_matches_daily_diffs_and_reconstructs_every_snapshot(spark, history):
    snapshots = make_history_df(spark, history)
    change_log = rows_of(diff_history(snapshots, CALENDAR, ["id"], ["v"]))
    state = {}
    for date, expected in zip(CALENDAR, history):
        entries = [entry[2:] for entry in change_log if entry[0] == date]
        current = on(snapshots, date)
        previous = on(snapshots, CALENDAR.before(date))
        assert_rows_equal(
            diff_snapshots(current, previous, ["id"], ["v"], ALL_KINDS), entries
        )
        for key, _, _, before, after in entries:
            assert state.pop(key, None) == before != after
            state |= {key: after} if after else {}
        assert {key: row["v"] for key, row in state.items()} == expected


@HYPOTHESIS_SETTINGS
@given(HISTORIES)
def test_incremental_merge_is_idempotent_and_matches_full_rebuild(spark, history):
    snapshots = make_history_df(spark, history)
    expected = rows_of(build_versions(snapshots, CALENDAR, ["id"], ["v"]))
    versions = build_versions(snapshots, CALENDAR - [CALENDAR.last], ["id"], ["v"])
    for start in CALENDAR.last, CALENDAR.last, CALENDAR.days[1]:
        versions = save(
            extend_versions(versions, snapshots, start, CALENDAR, ["id"], ["v"])
        )
        assert_rows_equal(versions, expected)
