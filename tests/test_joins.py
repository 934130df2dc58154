from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from boardwatch.operators.as_of import as_of_join
from boardwatch.operators.joins import null_safe_join, salted_join
from tests.support import assert_rows_equal, day, frame, rows_of, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def sides(spark):
    keys = [None] * 3000 + [7] * 3000 + list(range(2000))
    left = frame(spark, "id INT, k INT", list(enumerate(keys)))
    right = frame(
        spark,
        "k INT, v INT",
        [(None, 0), (None, 1), *((k, k) for k in range(0, 99, 2))],
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    salted = salted_join(*sides, ["k"], "id", how, rows_per_salt=100)
    assert_rows_equal(salted, rows_of(null_safe_join(*sides, ["k"], how)))


def test_salted_join_spreads_hot_keys_across_partitions(spark, sides):
    def max_partition_fraction(df) -> float:
        sizes = [
            size for _, size in rows_of(df.groupBy(F.spark_partition_id()).count())
        ]
        return max(sizes) / sum(sizes)

    with settings(spark, SHUFFLE_JOIN_CONF):
        assert max_partition_fraction(null_safe_join(*sides, ["k"], "left")) > 0.375
        assert (
            max_partition_fraction(
                salted_join(*sides, ["k"], "id", "left", rows_per_salt=50)
            )
            < 0.2
        )


@pytest.mark.parametrize("span", [(-5, -1), (1, 5)])
def test_as_of_join_matches_brute_force(spark, span):
    rng = Random(5)
    rows, candidates = (
        [(rng.choice(["a", "b", None]), n, day(rng.randrange(90))) for n in range(80)]
        for _ in range(2)
    )
    expected = []
    for group, item, date in rows:
        start, end = (date + timedelta(days) for days in span)
        matches = [
            (d, -n) for g, n, d in candidates if g == group and start <= d <= end
        ]
        if matches:
            expected.append((group, item, date, max(matches)[0], -max(matches)[1]))
    input_dfs = (
        frame(spark, "g STRING, item INT, day DATE", side)
        for side in (rows, candidates)
    )
    assert_rows_equal(as_of_join(*input_dfs, ["g"], span), expected)
