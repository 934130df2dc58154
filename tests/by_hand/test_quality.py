from boardwatch.plans.quality import coverage, health, records
from tests.by_hand.rows import PLACES, make_fetch, job, links, present, url
from tests.support import assert_rows_equal, day, markers, make_timestamp

# On day 2, job a is captured, b fails twice, c is never fetched, d is removed and e is not listed.
FETCHES = {
    "listing_pages": [
        make_fetch(2, "list", links("a", "a?ref=1", "b", "c")),
        make_fetch(2, "more", links("a")),
    ],
    "job_pages": [
        *(make_fetch(1, key) for key in "abcd"),
        make_fetch(2, "a", "<b class=title>A</b>"),
        make_fetch(2, "b", http_status=500),
        make_fetch(2, "b", http_status=429),
        make_fetch(2, "e"),
    ],
}


def test_available_jobs_with_details(run):
    assert_rows_equal(
        run(coverage.available_jobs_with_details, **FETCHES),
        [
            *(
                (day(1), url(key), "not_listed", 0, n, None)
                for n, key in enumerate("abcd")
            ),
            (day(2), url("a"), "complete", 2, 4, "A"),
            (day(2), url("b"), "no_details", 1, None, None),
            (day(2), url("c"), "no_details", 1, None, None),
            (day(2), url("e"), "not_listed", 0, 7, None),
        ],
    )


def test_resume_fetch_queue(run):
    result = run(coverage.resume_fetch_queue, **FETCHES)
    assert_rows_equal(result, [(url("b"), 2, day(1)), (url("c"), 0, day(1))])


def test_doubtful_removals(run):
    result = run(coverage.doubtful_removals, **FETCHES)
    assert_rows_equal(result, [(day(2), url("b"), 2, 429), (day(2), url("c"), 0, None)])


def test_pagination(run):
    next_pages = {
        "a": "a?2",
        "a?2": None,
        "b": "b?2",
        "b?2": "b?3",
        "b?3": "b?2",
        "c": "c?2",
    }
    listings = [
        make_fetch(1, path, links(href, kind="next") if href else "")
        for path, href in next_pages.items()
    ]
    assert_rows_equal(
        run(
            coverage.listing_pagination_reach,
            listing_pages=[*listings, make_fetch(1, "d", html="<html>")],
        ),
        [
            (day(1), url("a"), 2, "complete", None),
            (day(1), url("b"), 3, "loop", None),
            (day(1), url("c"), 1, "broken", url("c?2")),
            (day(1), url("d"), 0, "broken", url("d")),
        ],
    )


def test_capture_health(run):
    job_pages = [
        make_fetch(1, "a"),
        make_fetch(1, "a", page_id=0),
        make_fetch(1, "b", hours=2, http_status=None),
    ]
    job_pages += [make_fetch(3, "a", http_status=404), make_fetch(3, "b", html=None)]
    assert_rows_equal(
        run(
            health.capture_health_by_day,
            job_pages=job_pages,
            capture_markers=markers(1, 1, 2, 4),
        ),
        [
            (day(1), 2, 1, 1, 0, 1, 0, make_timestamp(1, 2), 2),
            (day(2), 0, 0, 0, 0, 0, 0, None, 1),
            (day(3), 2, 0, 0, 1, 0, 1, make_timestamp(3), 0),
        ],
    )


def test_alerts_only_below_75_percent_of_median(run):
    alerts = run(health.broken_capture_alerts, present(d1="abcd", d2="abc", d3="ab"))
    assert_rows_equal(
        alerts.where("metric = 'jobs'").drop("metric"),
        [(day(1), 4, None, False), (day(2), 3, 4.0, False), (day(3), 2, 3.5, True)],
    )


def test_selector_coverage(run):
    job_pages = [
        make_fetch(1, "a", "<b class=title>A</b>"),
        make_fetch(1, "b"),
        make_fetch(1, "c", http_status=500),
    ]
    zero_coverage_rows = (
        (day(1), name, 2, 0, 0.0)
        for name in ("company", "location", "salary", "posted_date")
    )
    result = run(health.selector_coverage_by_day, job_pages=job_pages)
    assert_rows_equal(result, [(day(1), "title", 2, 1, 0.5), *zero_coverage_rows])


def test_deduplicates_snapshots(run):
    rows = [
        job(1, "a", title="A"),
        job(1, "a"),
        job(1, "b"),
        job(1, "b", page_id=2),
        job(1, None),
    ]
    assert_rows_equal(
        run(records.dedupe_snapshots, rows),
        [
            (day(1), "a", 1, None, None, None, 2, True),
            (day(1), "b", 2, None, None, None, 1, False),
        ],
    )


def test_validation_lists_all_failed_rules_in_order(run):
    valid_row = job(1, "a", title="A", location="Oslo", posted_date=day(1))
    invalid_row = job(
        1, None, title=" ", salary=0, posted_date=day(2), company="?", location="oslo"
    )
    result = run(records.validate_snapshots, [valid_row, invalid_row], places=PLACES)
    reasons = "missing_key blank_title bad_salary posted_in_future unknown_company unknown_location"
    assert_rows_equal(result, [(1, day(1), None, reasons.split())])
