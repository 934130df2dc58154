from boardwatch.streaming import changes, daily, fetches, sightings
from tests.by_hand.rows import PLACES, entry, make_fetch, job, links, url
from tests.support import assert_rows_equal, day, make_timestamp


def test_removed_job_keeps_title_from_previous_snapshot(run):
    job_pages = [
        make_fetch(1, "a", "<b class=title>A</b>"),
        make_fetch(2, "a", http_status=500),
        make_fetch(3, "b"),
    ]
    assert_rows_equal(
        run(daily.incremental_daily_run, job_pages=job_pages),
        [
            (day(1), None, url("a"), "added", "A"),
            (day(3), day(1), url("a"), "removed", "A"),
            (day(3), day(1), url("b"), "added", None),
        ],
    )


def test_session_spans_gap_of_exactly_sixty_hours(run):
    events = [("a", 0), ("a", 60), ("a", 121), ("b", 61)]
    assert_rows_equal(
        run(
            sightings.stream_job_expiry,
            [job(1, key, fetched_at=make_timestamp(1, hours)) for key, hours in events],
        ),
        [
            ("a", make_timestamp(1), make_timestamp(1, 60), 2, True),
            ("a", make_timestamp(1, 121), make_timestamp(1, 121), 1, False),
            ("b", make_timestamp(1, 61), make_timestamp(1, 61), 1, False),
        ],
    )


def test_late_arriving_entry_does_not_overwrite_newer_state(run):
    log = [entry(1, 2, "a", "removed"), entry(2, 1, "a", "added", after="A")]
    log += [
        entry(3, 2, "b", "changed", after="New"),
        entry(4, 1, "b", "added", after="Old"),
    ]
    result = run(changes.stream_current_jobs, logged_changes=log)
    assert_rows_equal(result, [("b", 3, day(2), "New", None, None, None, None)])


def test_change_counts_exclude_superseded_entries(run):
    oslo = {"location": "Oslo"}
    log = [
        entry(1, 1, "a", "added"),
        (2, day(1), None, "a", "removed", oslo),
        entry(3, 1, "b", "changed"),
    ]
    result = run(changes.stream_change_counts, logged_changes=log, places=PLACES)
    assert_rows_equal(result, [(day(1), "NO", 0, 1, 0), (day(1), None, 0, 0, 1)])


def test_each_fetch_is_counted_in_four_sliding_windows(run):
    job_pages = [
        make_fetch(1, "a", hours=1),
        make_fetch(1, "b", hours=1.75, http_status=None),
    ]
    assert_rows_equal(
        run(fetches.stream_fetch_windows, job_pages=job_pages),
        [
            *((make_timestamp(1, start), 1, 0, 0.0) for start in (0.25, 0.5, 0.75)),
            (make_timestamp(1, 1), 2, 1, 0.5),
            *((make_timestamp(1, start), 1, 1, 1.0) for start in (1.25, 1.5, 1.75)),
        ],
    )


def test_stream_join_matches_details_up_to_eight_hours_after_listing(run):
    details = [make_fetch(1, "a", hours=hours) for hours in (19.99, 20, 28, 28.01)]
    listings = [make_fetch(1, "list", links("a", "a", "b"), hours=20)]
    assert_rows_equal(
        run(
            fetches.stream_listing_detail_match,
            listing_pages=listings,
            job_pages=details,
        ),
        [(0, url("a"), 1, 0), (0, url("a"), 2, 8 * 3600), (0, url("b"), None, None)],
    )
