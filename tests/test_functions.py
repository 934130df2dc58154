from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boardwatch.functions.csv_records import csv_fields
from boardwatch.functions.json_records import is_json_object
from boardwatch.functions.text import clean_list, clean_text, tag_set, words
from boardwatch.functions.times import time_bucket
from boardwatch.functions.urls import canonical_url, is_web_url, resolve_url
from boardwatch.functions.values import dollars, iso_date, plain_amount, whole_number
from tests.support import evaluate, settings


def url_key(url):
    return F.when(is_web_url(url), canonical_url(url))


CASES = {
    clean_text: {
        "Data \nEngineer": "Data Engineer",
        "  a \t b  c\u3000\x85": "a b c",
        "a\u200bb": "a\u200bb",
        " \r\n": None,
        "": None,
    },
    iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "2024-01-01\n", "0000-01-01", "soon"]
        ),
    },
    whole_number: {
        "0" * 30 + "12": 12,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "+1", "-1", "1.0", " 1", "٣", ""]),
    },
    dollars: {
        "$120,000": Decimal(120_000),
        "$5.25": Decimal("5.25"),
        "$9,999,999,999.99": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["$120000", "$1,20,000", "$1.5", "120", "$10,000,000,000", "$-1", "$"]
        ),
    },
    plain_amount: {
        "-1.5": Decimal("-1.5"),
        **dict.fromkeys(["1.234", "1.", ".5", "1e3", "1" * 11]),
    },
    url_key: {
        "HTTPS://Host:8080/Job/%2f?b=2&a=1#top": "https://host:8080/Job/%2f?a=1&b=2",
        "http://a/?ref&ref=x&utm_source=y&utm_&&": "http://a/",
        "http://a?referrer=x&Ref=1&UTM_a": "http://a?Ref=1&UTM_a&referrer=x",
        "http://a?x=utm_&x=utm_&/B@C": "http://a?/B@C&x=utm_&x=utm_",
        "http://a/?\U0001f600&～": "http://a/?～&\U0001f600",
        "http://Ann@HOST/#?a=1": "http://Ann@host/",
        **dict.fromkeys(
            ["", "/job/1", "ftp://a/", "http:///a", "http://:80/", "http://ann@/"]
        ),
        **dict.fromkeys(["http://a/b c", "http://a/\n", "http://a/# ", "httpſ://a/"]),
    },
    csv_fields: {
        'a,"b,""c""",,"", d ': ["a", 'b,"c"', None, None, " d "],
        '"a\r\nb",""""': ["a\r\nb", '"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        "": [None],
        **dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"']),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_valid_input_and_returns_null_otherwise(spark, function):
    cases = {**CASES[function], None: None}
    assert dict(zip(cases, evaluate(spark, function(F.col("value")), cases))) == cases


def test_url_canonicalization_is_idempotent(spark):
    keys = [key for key in CASES[url_key].values() if key]
    assert evaluate(spark, canonical_url(F.col("value")), keys) == keys


@pytest.mark.parametrize(
    ("dropped", "query"), [(["s.d", "x*"], "ref&sid=2"), ([], "ref&s.d&sid=2&xy")]
)
def test_dropped_query_parameters_are_configurable(spark, dropped, query):
    key = canonical_url(F.col("value"), dropped)
    assert evaluate(spark, key, ["http://a/?xy&sid=2&s.d&ref"]) == [
        f"http://a/?{query}"
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "http:g": "http:g",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
    }
    resolved = resolve_url(F.lit("http://a/b/c/d;p?q"), F.col("value"))
    assert dict(zip(examples, evaluate(spark, resolved, examples))) == examples


def test_resolve_url_handles_base_url_edge_cases(spark):
    cases = {
        ("HTTP://Host", "g"): "HTTP://Host/g",
        ("http://a?x=/y/", "g//h?"): "http://a/g//h?",
        ("http://a/b#c", ""): "http://a/b",
        ("http://a/", "//[::1]/../g"): "http://[::1]/g",
        ("http://a/", "//[broken/g"): None,
        ("/relative", "g"): None,
        (None, "g"): None,
        (None, "HTTP://B/../g"): "HTTP://B/../g",
        ("http://a/", None): None,
    }
    resolved = resolve_url(F.col("base"), F.col("href"))
    assert (
        dict(zip(cases, evaluate(spark, resolved, cases, "base STRING, href STRING")))
        == cases
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"seal": "x"}']
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    trailing = [
        "{} x",
        "{}{}",
        "{}}",
        "{}}]",
        '{}, "b": 1',
        '{}}, {"b": 1',
        '{}, "body": 1',
    ]
    results = evaluate(
        spark, is_json_object(F.col("value")), valid + invalid + trailing
    )
    assert results == [True] * len(valid) + [False] * len(invalid + trailing)


def test_lists_are_cleaned(spark):
    lists = [[" B ", "a", None, "", "b", "\t"], [" "], [], None]
    schema = "value ARRAY<STRING>"
    assert evaluate(spark, clean_list("value"), lists, schema) == [
        ["B", "a", "b"],
        *[None] * 3,
    ]
    assert evaluate(spark, tag_set("value"), lists, schema) == [
        ["\t", "a", "b"],
        [],
        [],
        [],
    ]


def test_tokenizes_text_into_alphanumeric_words(spark):
    texts = ["Sr. Ingénieur_3D  (研究)", "İremote", "--", None]
    expected = [["sr", "ingénieur", "3d", "研究"], ["İremote".lower()], [], []]
    assert evaluate(spark, words("value"), texts) == expected


def test_time_buckets_ignore_session_time_zone(spark):
    # Daylight saving time began in New York on this date, skipping from 2:00 to 3:00.
    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in range(5)]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        bucket_col = time_bucket("value", timedelta(hours=1))
        buckets = evaluate(spark, bucket_col, timestamps, "value TIMESTAMP_NTZ")
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2, 3, 4]
