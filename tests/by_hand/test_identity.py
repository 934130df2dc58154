import pytest

from boardwatch.plans.identity import companies, openings
from tests.by_hand.rows import job, present, make_redirects
from tests.support import assert_rows_equal, day

MOVE = day(2), "a", "b", 1
POSITION = {"company": "Acme", "title": "Chef"}
REPOSTS = [
    job(1, "b", **POSITION),
    job(1, "a", **POSITION),
    job(15, "c", company="Acme", title=" chef"),
]
REPOSTS += [
    job(30, "d", **POSITION),
    job(2, "e", title="Chef"),
    job(3, "f", title="Chef"),
]


@pytest.mark.parametrize(
    ("hops", "moves"),
    [
        ([("a", "b"), ("b", "c")], [MOVE, (day(3), "b", "c", 1)]),
        ([("a", "b"), ("b", "expired"), ("a", "expired")], [MOVE]),
        ([("a", "b"), ("b", None), ("a", None)], [MOVE]),
        ([("a", "short"), ("short", "a"), ("short", "b")], [(day(2), "a", "b", 2)]),
        ([("a", "c"), ("c", "a"), ("b", "z")], []),
    ],
    ids=[
        "moved again",
        "expired later",
        "dead end later",
        "short link",
        "added on another day",
    ],
)
def test_detects_moved_jobs_from_redirects(run, hops, moves):
    rows = present(d1="az", d2="bz", d3="cz")
    assert_rows_equal(
        run(openings.moved_jobs, rows, url_redirects=make_redirects(*hops)), moves
    )


def test_classifies_each_redirect_outcome(run):
    hops = ("a", "old"), ("a", "b"), ("b", "c"), ("d", None), ("e", "f"), ("f", "f")
    assert_rows_equal(
        run(openings.resolve_redirects, url_redirects=make_redirects(*hops)),
        [
            ("a", "resolved", "c", 2),
            ("b", "resolved", "c", 1),
            ("d", "dead_end", None, None),
            ("e", "loop", None, None),
            ("f", "loop", None, None),
        ],
    )


def test_repost_requires_company_match_within_fourteen_days(run):
    assert_rows_equal(run(openings.detect_reposts, REPOSTS), [("c", "a", 14)])


def test_openings_link_reposts_and_redirects_but_not_via_non_job_pages(run):
    redirects = make_redirects(("e", "d"), ("f", "expired"), ("a", "expired"))
    assert_rows_equal(
        run(openings.group_keys_into_openings, REPOSTS, url_redirects=redirects),
        [
            *((key, "a", 3, day(1)) for key in "abc"),
            *((key, "d", 2, day(2)) for key in "de"),
            ("f", "f", 1, day(3)),
        ],
    )


def test_ownership_cycle_uses_min_company_name_as_group_name(run):
    company_rows = [
        ("A", None, "C"),
        ("C", None, "B"),
        ("B", None, "C"),
        ("D", None, "Unlisted"),
    ]
    rows = [
        job(1, str(n), company=name)
        for n, name in enumerate(["A", "A", "B", "D", "E", None])
    ]
    assert_rows_equal(
        run(companies.company_group_totals, rows, companies=company_rows),
        [("B", 3, 2, 1), ("Unlisted", 1, 1, 0), ("E", 1, 1, 1)],
    )
