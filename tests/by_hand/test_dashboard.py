from boardwatch.plans.dashboard import breakdowns, serving, trends
from boardwatch.plans.models.skills import frequent_tag_sets
from tests.by_hand.rows import PLACES, job, present
from tests.support import assert_rows_equal, day

OPEN_JOBS = [
    job(1, "a"),
    job(2, "a", title="Chef", company="Acme", location="Oslo", salary=100),
    job(2, "b", title=" chef", company="Acme", location="Bergen", salary=200),
    job(2, "c", title="Baker", company="Bolt", location="Oslo", salary=-1),
    job(2, "d", title="Chef", location="Remote", salary=70),
]
LOOKUP_TABLES = {"places": PLACES, "companies": [("Acme", "Food")]}


def test_top_companies_and_titles(run):
    assert_rows_equal(
        run(breakdowns.top_hiring_companies, OPEN_JOBS, [2], **LOOKUP_TABLES),
        [
            (1, "Acme", "Food", 2, 2, 300, 150.0, 100, 200),
            (2, "Bolt", None, 1, 1, *[None] * 4),
        ],
    )
    titles = run(breakdowns.top_titles_per_country, OPEN_JOBS, [1], **LOOKUP_TABLES)
    assert_rows_equal(titles, [("NO", 1, "chef", 2, 2 / 3)])


def test_geography_rollup(run):
    assert_rows_equal(
        run(breakdowns.jobs_by_geography, OPEN_JOBS, **LOOKUP_TABLES),
        [
            ("location", "Europe", "NO", "Oslo", 2, 1, 2),
            ("location", "Europe", "NO", "Bergen", 1, 1, 1),
            ("location", None, None, "Remote", 1, 1, 0),
            ("country", "Europe", "NO", None, 3, 2, 2),
            ("country", None, None, None, 1, 1, 0),
            ("region", "Europe", None, None, 3, 2, 2),
            ("region", None, None, None, 1, 1, 0),
            ("world", None, None, None, 4, 3, 2),
        ],
    )


def test_cube_distinguishes_null_sector_from_subtotal(run):
    cube = run(breakdowns.job_filter_cube, OPEN_JOBS[1:], **LOOKUP_TABLES)
    by_sector = [("Food", 2, 2, 150.0), (None, 2, 1, 70.0)]
    assert_rows_equal(
        cube.drop("snapshot_date", "seniority", "job_type"),
        [
            (n, *row)
            for n in range(8)
            for row in ([(None, 4, 3, 370 / 3)] if n % 2 else by_sector)
        ],
    )


def test_percentiles_are_interpolated(run):
    assert_rows_equal(
        run(breakdowns.salary_percentiles, OPEN_JOBS, **LOOKUP_TABLES),
        [("NO", None, 2, 110.0, 150.0, 190.0), (None, None, 1, 70.0, 70.0, 70.0)],
    )


def test_publishes_identical_rows_to_all_targets(run):
    published = run(
        serving.publish_open_jobs, [job(1, "a", title="", description='"a",\r\n')]
    )
    row = "a", "", None, None, None, None, '"a",\r\n'
    assert_rows_equal(
        published, [(target, *row) for target in ("view", "parquet", "csv", "json")]
    )


def test_moving_average_ignores_missing_snapshots(run):
    assert_rows_equal(
        run(trends.new_jobs_trend, present(d1="a", d2="abc", d8="a", d9="adefghi")),
        [
            (day(1), None, None, None),
            (day(2), 2, 2.0, None),
            *((day(n), None, 2.0, None) for n in range(3, 8)),
            (day(8), 0, 1.0, None),
            (day(9), 6, 3.0, 1.5),
        ],
    )


def test_company_change_counts_as_close_and_open(run):
    rows = [
        job(n, "a", company=name)
        for n, name in [(1, "Acme"), (2, None), (7, "Acme"), (8, "Bolt")]
    ]
    assert_rows_equal(
        run(trends.company_hiring_flows, rows),
        [
            ("Acme", day(1), 2, 1, 1),
            ("Acme", day(8), 0, 1, 0),
            ("Bolt", day(8), 1, 0, 1),
        ],
    )


def test_classifies_each_salary_revision_type(run):
    rows = [
        job(n, "a", salary=salary)
        for n, salary in enumerate([None, 0, 100, 150, 75, -1], 3)
    ]
    assert_rows_equal(
        run(trends.weekly_salary_revisions, rows),
        [
            (day(1), "disclosed", 1, None),
            (day(1), "raised", 1, 0.5),
            (day(1), "cut", 1, -0.5),
            (day(8), "withdrawn", 1, None),
        ],
    )


def test_survival_curve_excludes_first_snapshot_and_relistings(run):
    assert_rows_equal(
        run(
            trends.listing_survival_curve, present(d1="z", d2="abc", d3="bc", d5="acd")
        ),
        [(None, 0, 4, 0, 1, 1.0), (None, 1, 3, 1, 0, 2 / 3), (None, 3, 2, 1, 1, 1 / 3)],
    )


def test_discovery_lag_bucket_boundaries(run):
    rows = [
        job(10, str(lag), posted_date=day(10 - lag))
        for lag in (-1, 0, 1, 2, 3, 4, 7, 8, 99)
    ]
    counts = {"unknown": 1, "future": 1, "0": 1, "1": 1, "2-3": 2, "4-7": 2, "8+": 2}
    result = run(trends.discovery_lag, [*present(d1="a", d10="ab"), *rows])
    assert_rows_equal(
        result, [(bucket, count, count / 10) for bucket, count in counts.items()]
    )


def test_frequent_tag_sets_require_min_support_of_ten_jobs(run):
    tag_lists = [["A", "b"]] * 10 + [["c", "d"]] * 9 + [["a"], [""]]
    result = run(
        frequent_tag_sets,
        [job(1, str(n), tags=tags) for n, tags in enumerate(tag_lists)],
    )
    assert_rows_equal(result, [(["a", "b"], 10, 20 / 11)])
