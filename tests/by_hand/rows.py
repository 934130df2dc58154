"""Helpers for building test input rows."""

from tests.support import day, make_timestamp

PLACES = [("Oslo", "NO", "Europe"), ("Bergen", "NO", "Europe"), ("Remote", None, None)]


def job(day_number: int, key: str | None, **fields) -> dict:
    return {"snapshot_date": day(day_number), "job_key": key, **fields}


def present(**keys_by_day: str) -> list[dict]:
    """Build snapshot rows from keyword arguments, e.g. d1="ab" for jobs a and b on day 1."""
    return [
        job(int(day_label[1:]), key)
        for day_label, keys in keys_by_day.items()
        for key in keys
    ]


def fields(title: str | None) -> dict:
    return {
        "title": title,
        "company": None,
        "location": None,
        "salary": None,
        "posted_date": None,
    }


def url(path: str) -> str:
    return f"http://x/{path}"


def make_fetch(
    day_number: int, path: str, body: str = "", hours: float = 0, **overrides
) -> dict:
    return {
        "snapshot_date": day(day_number),
        "fetched_at": make_timestamp(day_number, hours),
        "url": url(path),
        "http_status": 200,
        "html": f"<html>{body}</html>",
        **overrides,
    }


def links(*paths: str, kind: str = "job") -> str:
    return "".join(f'<a class="{kind}" href="{path}">{path}</a>' for path in paths)


def make_redirects(*url_pairs: tuple) -> list[tuple]:
    """Build one redirect row per (from_url, to_url) pair, timestamped in the order given."""
    return [
        (index, make_timestamp(1, index), *pair) for index, pair in enumerate(url_pairs)
    ]


def entry(
    change_id: int, day_number: int, key: str, kind: str, before=None, after=None
) -> tuple:
    row_images = before and fields(before), after and fields(after)
    return change_id, day(day_number), None, key, kind, *row_images
