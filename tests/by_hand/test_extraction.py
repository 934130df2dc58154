from decimal import Decimal
from hashlib import sha256

from boardwatch.plans.daily.run import daily_extract_snapshot
from boardwatch.plans.extraction import pages, scraped
from tests.by_hand.rows import make_fetch, links, url
from tests.support import assert_rows_equal, day, make_timestamp


def test_parse_salary_ranges(run):
    cases = {
        "$105k – $90K": ("parsed", "year", 90_000, 105_000),
        "$55.29/HOUR": ("parsed", "hour", Decimal("115003.20"), Decimal("115003.20")),
        "$\xa04,000-$4500/month": ("parsed", "month", 48_000, 54_000),
        "$9,999,999,999": ("parsed", "year", 10**10 - 1, 10**10 - 1),
        **dict.fromkeys([None, " \t"], ("missing", None, None, None)),
        **dict.fromkeys(
            ["n/a", "$1,00", "$5.5", "$10000000K", "$1-$2-$3"],
            ("unparsed", None, None, None),
        ),
    }
    result = run(
        scraped.parse_salary_ranges, scraped_jobs=[{"salary": text} for text in cases]
    )
    assert_rows_equal(result, [(n, *row) for n, row in enumerate(cases.values())])


def test_resolve_posted_dates(run):
    cases = {
        "2024-01-05": (day(5), "stated"),
        "Today": (day(31), "relative"),
        "yesterday": (day(30), "relative"),
        " 3\xa0 day ago": (day(28), "relative"),
        "2 weeks ago": (day(17), "at_latest"),
        "30+ days ago": (day(1), "at_latest"),
        **dict.fromkeys([None, " "], (None, "missing")),
        **dict.fromkeys(
            ["2024-02-30", "1000 days ago", "2+ weeks ago", "soon"], (None, "unparsed")
        ),
    }
    rows = [{"snapshot_date": day(31), "posted_date": text} for text in cases]
    result = run(scraped.resolve_posted_dates, scraped_jobs=rows)
    assert_rows_equal(result, [(n, *row) for n, row in enumerate(cases.values())])


def test_conform_scraped_fields(run):
    rows = [
        dict(
            title=" A\xa0 b",
            company=" ",
            salary="$1,000.50",
            posted_date="2024-01-02",
            openings="007",
            tags="b, ,a,b",
        ),
        dict(salary="1000", posted_date="2024-02-30", openings="2147483648", tags=","),
    ]
    assert_rows_equal(
        run(scraped.conform_scraped_fields, scraped_jobs=rows),
        [
            (0, "A b", None, None, Decimal("1000.50"), day(2), 7, ["b", "a", "b"], 0),
            (1, *[None] * 7, 3),
        ],
    )


def test_assign_job_keys(run):
    cases = {
        "HTTP://X:80/A?b=1&utm_x&&ref=2&a=%2F&Ref#top": (
            "http://x:80/A?Ref&a=%2F&b=1",
            None,
        ),
        "https://x/a?ref": ("https://x/a", None),
        **dict.fromkeys([None, ""], (None, "missing")),
        **dict.fromkeys(
            ["/a", "ftp://x", "http:///a", "http://x/a b"], (None, "invalid")
        ),
    }
    result = run(
        pages.assign_job_keys, job_pages=[make_fetch(1, "", url=text) for text in cases]
    )
    assert_rows_equal(result, [(n, *row) for n, row in enumerate(cases.values())])


def test_extract_listing_links(run):
    body = (
        links("../a?x=1&amp;y", "mailto:b")
        + "<a class=job>none</a><!--<a class=job href=c>-->"
    )
    listings = [
        make_fetch(1, "list/1", body),
        make_fetch(1, "list/2", links("d"), http_status=500),
    ]
    assert_rows_equal(
        run(pages.extract_listing_links, listing_pages=listings),
        [(0, 0, url("a?x=1&y"), "../a?x=1&y"), (0, 1, "mailto:b", "mailto:b")],
    )


def test_extract_detail_fields(run):
    body = """<H1 CLASS='big title'>A<b>B</b> &amp; C</H1>
        <p class=title>second</p><i class=company> </i>
        <li class=tag>x</li><li class=tag></li><li class=tag>x</li><a class=apply href=/go>go</a>"""
    result = run(
        pages.extract_detail_fields,
        job_pages=[make_fetch(1, "a", body), make_fetch(1, "b", html=body)],
    )
    assert_rows_equal(
        result, [(0, "AB & C", None, None, None, None, None, ["x", "x"], "/go")]
    )


def test_extract_pattern_fields(run):
    html = '<html lang="en"><!-- Ref: AB-12 --> 123+ years, 5+ years, $1,000 to $1,000'
    job_pages = [
        make_fetch(1, "a", html=html, http_status=500),
        make_fetch(1, "b"),
        make_fetch(1, "c", html=None),
    ]
    assert_rows_equal(
        run(pages.extract_pattern_fields, job_pages=job_pages),
        [(0, "AB-12", 5, "en", ["1,000", "1,000"]), (1, *[None] * 4), (2, *[None] * 4)],
    )


def test_extract_other_site_pages(run):
    rows = [
        (
            1,
            None,
            "<html lang=de><title>T</title><a href=a></a><a></a><h1>Cut <a href=b",
        ),
        (2,),
    ]
    result = run(pages.extract_other_site_pages, pages=rows)
    assert_rows_equal(result, [(1, "T", "Cut", "de", 1), (2, None, None, None, 0)])


def test_read_captured_pages(run):
    job_pages = [
        make_fetch(1, "a", html=""),
        make_fetch(1, "a", html=None),
        make_fetch(2, "a"),
    ]
    assert_rows_equal(
        run(pages.read_captured_pages, arguments=[day(1)], job_pages=job_pages),
        [
            (fmt, day(1), n, make_timestamp(1), url("a"), 200, digest)
            for fmt in ("json", "parquet")
            for n, digest in enumerate([sha256().hexdigest(), None])
        ],
    )


def test_snapshot_uses_latest_day_with_usable_pages(run):
    job_pages = [make_fetch(1, "old"), make_fetch(2, "a", "<b class=title>First</b>")]
    job_pages += [
        make_fetch(2, "a?ref=1", "<b class=salary>$1,200</b>"),
        make_fetch(2, "a", http_status=500),
    ]
    result = run(
        daily_extract_snapshot,
        job_pages=[*job_pages, make_fetch(3, "a", http_status=None)],
    )
    assert_rows_equal(result, [(day(2), url("a"), 2, None, None, None, 1200, None)])
