"""Generate small random tables dense in edge cases: nulls, ties, duplicates, gaps and cycles.

All values are synthetic test data, including the deliberately malformed text.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import day, make_timestamp

SITE = "https://jobs.example"
KEYS = [f"{SITE}/job/{job_id}" for job_id in range(70)] + ["", " ", "\U0001f600", "～"]
COMPANIES = [
    "Acme",
    "acme",
    "Acme ",
    "",
    "Ärzte",
    "Birch",
    "Cedar",
    "Dune",
    "Elm",
    "Unlisted",
]
VALUES = {
    "title": [
        "Senior Analyst",
        " senior analyst ",
        "Remote-Senior",
        "İremote",
        "",
        "  ",
        None,
    ],
    "company": [*COMPANIES, *["Acme"] * 8, None],
    "location": ["Oslo", "Oslo", "Lima", "Remote", "Nowhere", "", None],
    "salary": [
        *map(Decimal, ("0", "-5", "0.01", "999.99", "1000", "1000", "9999999999.99")),
        None,
    ],
    "posted_date": [day(-40), day(1), day(7), day(9), day(45), day(90), None],
    "seniority": ["entry", "lead", "", None],
    "job_type": ["full_time", "contract", None],
    "tags": [
        None,
        [],
        [None],
        ["", " "],
        ["SQL", "sql ", "etl"],
        ["etl", "é", "sql"],
        ["\tgpu"],
    ],
    "description": [
        None,
        "",
        'a,"b"\r\nc\\',
        " forecasting_remote ",
        "#\rseniors\n",
        "x" * 40_000,
    ],
}
FIELDS = ("title", "company", "location", "salary", "posted_date")
URL_ENDINGS = [
    "",
    "",
    "?ref",
    "?b=2&a=1#top",
    "?a=1&utm_x=3&&b=2",
    "?",
    "#a?b=1",
    " ",
    "\u00a0",
]
SALARY_STRINGS = [
    "$1,000",
    "$1000",
    " $1,000.50\u00a0",
    "$9K–$8k",
    "$5 - $6 / HOUR",
    "$7/month",
    "$1,00",
    "$",
]
SALARY_STRINGS += [
    "$9,999,999,999.99",
    "$10,000,000,000",
    "$9999999/hour",
    "$1-$99999999999",
    "\u3000",
    None,
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-1",
    "0000-01-01",
    "TODAY",
    "yesterday",
    "1 day ago",
]
DATE_STRINGS += [
    "2\u00a0 Weeks ago",
    "30+ days ago",
    "1+ day ago",
    "1000 days ago",
    "٣ days ago",
]
DATE_STRINGS += [" ", None]
CSV_FIELDS = ["", '""', "a", " a ", '"a,b"', '"a""b"', '"a\nb"', '""""'] * 4 + [
    'a"b',
    '"a',
    '"a"b',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        "job_snapshots": _snapshots(rng),
        "job_pages": _generate_job_pages(rng),
        "listing_pages": _generate_listing_pages(rng),
        "scraped_jobs": _generate_scraped_records(rng),
        "logged_changes": _generate_change_log(rng),
        "url_redirects": _generate_redirects(rng),
        "events": _generate_events(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
    reference_tables = _generate_reference_tables(rng, tables["job_snapshots"])
    return {**tables, **reference_tables, "export_lines": _generate_export_lines(rng)}


def _random_fields(rng: Random, field_names) -> dict:
    return {name: rng.choice(VALUES[name]) for name in field_names}


def _random_timestamp(rng: Random, day_number: int):
    offset = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    return make_timestamp(day_number, rng.choice([0, 4, 8, 12, 12.25, 36])) + offset


def _snapshots(rng: Random) -> list[dict]:
    rows = []
    for key in [*KEYS, None]:
        values = _random_fields(rng, VALUES)
        first_day = rng.randint(-3, 30)
        for day_number in range(
            max(first_day, 1), min(first_day + rng.choice([1, 3, 9, 40]), 31)
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]) if day_number != 13 else 0):
                values |= _random_fields(
                    rng, [name for name in VALUES if rng.random() < 0.05]
                )
                time_fields = {
                    "snapshot_date": day(day_number),
                    "fetched_at": _random_timestamp(rng, day_number),
                }
                rows.append(
                    {
                        **time_fields,
                        "job_key": None if day_number == 20 else key,
                        **values,
                    }
                )
    rng.shuffle(rows)
    return [{"page_id": index - 50, **row} for index, row in enumerate(rows)]


def _random_url(rng: Random) -> str | None:
    valid_url = rng.choice([SITE, SITE.upper()]) + f"/job/{rng.randrange(9)}"
    invalid_urls = [None, "", "/job/1", "http:///a"]
    return rng.choice([valid_url + rng.choice(URL_ENDINGS)] * 8 + invalid_urls)


def _generate_fetch(rng: Random, page_id: int, url: str | None, body: str) -> dict:
    day_number = rng.choice([1, 2, 3, 5, 10, 73])
    return {
        "page_id": page_id,
        "snapshot_date": day(day_number),
        "fetched_at": _random_timestamp(rng, day_number),
        "url": url,
        "http_status": 500 if day_number == 3 else rng.choice([200] * 8 + [None, 404]),
        "html": rng.choice([f"<html>{body}</html>"] * 8 + [f"<html>{body}", "", None]),
    }


def _generate_job_pages(rng: Random) -> list[dict]:
    def generate_body() -> str:
        field_options = {
            "title": ["A &amp; B", " a\n b ", ""],
            "salary": SALARY_STRINGS,
            "posted_date": DATE_STRINGS,
        }
        field_values = [
            (name, rng.choice(options)) for name, options in field_options.items()
        ]
        return "".join(
            f'<span class="{name}">{text}</span>' for name, text in field_values if text
        )

    return [
        _generate_fetch(rng, page_id, _random_url(rng), generate_body())
        for page_id in range(300)
    ]


def _generate_listing_pages(rng: Random) -> list[dict]:
    def generate_path() -> str:
        return f"/list/{rng.choice('ab')}" + rng.choice(["", "?page=2", "?page=3"])

    def generate_body() -> str:
        hrefs = [f"/job/{rng.randrange(12)}{rng.choice(URL_ENDINGS)}" for _ in range(3)]
        links = "".join(f'<a class="job" href="{href}">Job</a>' for href in hrefs)
        return links + rng.choice(
            [f'<a class="next" href="{generate_path()}">Next</a>'] * 5 + [""]
        )

    return [
        _generate_fetch(rng, page_id, SITE + generate_path(), generate_body())
        for page_id in range(120)
    ]


def _generate_scraped_records(rng: Random) -> list[dict]:
    return [
        {
            "page_id": page_id,
            "snapshot_date": day(rng.choice([1, 2, 4])),
            "url": _random_url(rng),
            "title": rng.choice(["a b", "a\u2009 b", " a b\n", "", None]),
            "salary": rng.choice(SALARY_STRINGS + [None] * 14),
            "posted_date": rng.choice(DATE_STRINGS),
            "openings": rng.choice(
                ["007", "2147483648", "+1", "1.0", "٣", "\u00a0", None]
            ),
            "tags": rng.choice(["a, b ,,a", " , ", "a\u00a0 b", None]),
        }
        for page_id in range(300)
    ]


def _generate_export_lines(rng: Random) -> list[dict]:
    def generate_line() -> str | None:
        fields = [
            rng.choice(
                ["2024-01-01", '"2024-01-02"'] * 4 + ["", "2024-02-30", "snapshot_date"]
            ),
            *rng.choices(CSV_FIELDS, k=4),
            rng.choice(["2023-12-31", "", '""', " 2023-12-31"]),
            rng.choice(
                ["", "-1", "1.5", "9999999999.99", "1.234", "12345678901", "1e3"]
            ),
            "extra",
        ]
        record = ",".join(fields[: rng.choice([5, 6, 6, 7, 7, 8])])
        return rng.choice([record] * 20 + ["", None])

    return [
        {"line_id": line_id, "file_name": "a.csv", "line_text": generate_line()}
        for line_id in range(400)
    ]


def _generate_change_log(rng: Random) -> list[dict]:
    row_images = [
        None,
        dict.fromkeys(FIELDS),
        *(_random_fields(rng, FIELDS) for _ in range(3)),
    ]
    return [
        {
            "change_id": change_id,
            "snapshot_date": day(rng.choice([-60, -46, -45, -31, -30, -5, 0, 1])),
            "job_key": rng.choice(KEYS),
            "change_type": rng.choice(
                ["added", "changed", "removed"] * 3 + ["Added", ""]
            ),
            "before_row": rng.choice(row_images),
            "after_row": rng.choice(row_images),
            "recorded_at": make_timestamp(rng.randrange(9)),
        }
        for change_id in range(400)
    ]


def _generate_redirects(rng: Random) -> list[dict]:
    urls = KEYS[-25:] + [f"{SITE}/short/{index}" for index in range(15)]
    return [
        {
            "redirect_id": redirect_id,
            "seen_at": make_timestamp(rng.randrange(2)),
            "from_url": rng.choice(urls),
            "to_url": rng.choice([*urls, None, None]),
        }
        for redirect_id in range(90)
    ]


def _generate_events(rng: Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(3),
            "ts": rng.choice(
                [make_timestamp(rng.choice([1, 2, 4]), rng.choice([0, 23.9])), None]
            ),
            "user_id": rng.choice([*range(25), None]),
            "event_type": rng.choice(["view", "", None]),
            "value": rng.choice([1.5, float("nan"), None]),
        }
        for _ in range(400)
    ]


def _generate_reference_tables(
    rng: Random, snapshots: list[dict]
) -> dict[str, list[dict]]:
    marker_days = [
        day_number for day_number in range(-1, 30) if day_number not in (10, 24)
    ] + [4, 17, 17, 40]
    return {
        "capture_markers": [
            {
                "marker_id": marker_id,
                "snapshot_date": day(day_number),
                "path": "run",
                "landed_at": make_timestamp(
                    day_number, rng.choice([-1, 8, 8, 8, 32, 60])
                ),
            }
            for marker_id, day_number in enumerate(marker_days)
        ],
        "companies": [
            {
                "company": name,
                "sector": rng.choice(["media", "", None]),
                "parent_company": rng.choice([*COMPANIES, None]),
            }
            for name in COMPANIES[:-1]
        ],
        "warehouse_jobs": [
            {
                "job_key": key,
                **{name: row[name] for name in FIELDS},
                "is_open": rng.random() < 0.7,
                "updated_on": rng.choice(
                    [row["snapshot_date"], day(0), day(29), day(35)]
                ),
                "note": rng.choice(["check pay", "", None]),
            }
            for key, row in {row["job_key"]: row for row in snapshots}.items()
            if key is not None and rng.random() < 0.8
        ],
        "places": [
            {"location": "Oslo", "country": "Norway", "world_region": "Europe"},
            {"location": "Lima", "country": "Peru"},
            {"location": "", "country": "Peru", "world_region": "Americas"},
            {"location": "Remote"},
        ],
    }
