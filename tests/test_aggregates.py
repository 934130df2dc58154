from datetime import timedelta
from random import Random

import numpy as np
from pyspark.sql import functions as F

from boardwatch.operators.percentiles import exact_percentiles
from boardwatch.operators.sessions import merge_sessions
from boardwatch.operators.summarize import rank_by_count, summarize
from tests.support import assert_rows_equal, frame, make_timestamp


def test_totals_and_top_groups_with_ties(spark):
    df = frame(
        spark, "k STRING", [(k,) for k in ("z", "z", "z", None, None, "b", "b", "a")]
    )
    aggregations = {"n": F.count("*")}
    assert_rows_equal(summarize(df, [], aggregations), [(8,)])
    assert_rows_equal(
        summarize(df, ["k"], aggregations, top=3),
        [(1, "z", 3), (2, "b", 2), (3, None, 2)],
    )


def test_equal_counts_share_a_rank(spark):
    df = frame(spark, "g STRING, n INT", [(None, 5), (None, 5), (None, 2), ("a", 2)])
    expected = [(None, 5, 1), (None, 5, 1), (None, 2, 3), ("a", 2, 1)]
    assert_rows_equal(rank_by_count(df, ["g"], "n", "rank", spread_by="g"), expected)


def test_percentiles_match_numpy_for_any_bucket_width(spark):
    rng = Random(2)
    groups = {
        "one": [5],
        "two": [-10, 10**9],
        "ties": [rng.randrange(3) for _ in range(101)],
        None: [rng.randrange(-500, 5000) for _ in range(1000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"low": 0, "tenth": 0.1, "third": 1 / 3, "median": 0.5, "high": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    df = frame(spark, "g STRING, v INT", rows)
    for width in (1, 70, 10**12):
        assert_rows_equal(exact_percentiles(df, ["g"], "v", quantiles, width), expected)


def test_session_gap_is_inclusive_and_late_event_merges_sessions(spark):
    def make_events(*timestamps):
        schema = (
            "k INT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, sightings BIGINT"
        )
        return frame(spark, schema, [(1, ts, ts, 1) for ts in timestamps])

    gap = timedelta(hours=10)
    after_timeout = make_timestamp(1, 20) + timedelta(microseconds=1)
    sessions_df = merge_sessions(
        make_events(make_timestamp(1), make_timestamp(1, 10), after_timeout), ["k"], gap
    )
    assert_rows_equal(
        sessions_df,
        [
            (1, make_timestamp(1), make_timestamp(1, 10), 2),
            (1, after_timeout, after_timeout, 1),
        ],
    )
    merged_df = merge_sessions(
        sessions_df.union(make_events(make_timestamp(1, 15))), ["k"], gap
    )
    assert_rows_equal(merged_df, [(1, make_timestamp(1), after_timeout, 4)])
