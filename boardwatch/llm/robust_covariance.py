"""Minimum-covariance-determinant estimates for any number of groups, with built-in functions only.

A concentration step takes the rows nearest to a group's estimate and replaces it by their mean and
covariance, which lowers the determinant; see Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator" (1999). Steps start from medians and quartiles.

All rows of all groups take part in every step. They are summed into narrow bins of distance before
the shuffle, so a group is never sorted or gathered, however large it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.operators.joins import broadcast_if_small
from boardwatch.sources.workspace import save_and_count

_BINS_PER_UNIT = 64
_NORMAL_IQR = 1.349
# A group of this size has its least variances doubled, as few rows say little about the spread.
_SMALL_GROUP_ROWS = 10


def add_robust_distances(
    rows: DataFrame,
    by: Sequence[str],
    features: Sequence[Column],
    least_spreads: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Add each row's squared Mahalanobis `distance` from the robust estimate of its group `by`.

    An estimate rests on the share `support` of its group. The squares of the positive
    `least_spreads` are added to its variances, so that it is never singular. Steps end once no
    log-determinant falls by `tolerance`. A row with a null feature takes no part and has no
    distance. `rows` is read in every step, so it should be a stored table.
    """
    size = len(features)
    points = rows.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(0), *by).alias("group"),
        *(feature.cast("double").alias(f"x{i}") for i, feature in enumerate(features)),
    )
    complete = points.drop("row").dropna()
    estimates, groups = save_and_count(
        _cholesky_factorize(_initial_estimate(complete, size), least_spreads)
    )

    def measure(some: DataFrame, how: str) -> DataFrame:
        known = broadcast_if_small(
            estimates, groups, row_bytes=256 + 8 * len(estimates.columns)
        )
        return _with_distance(some.join(known, "group", how), size)

    for step in range(max_steps):
        moments = _concentration_step(measure(complete, "inner"), size, support)
        improved = F.col("log_det") < F.col("earlier_log_det") - tolerance
        estimates, moving = save_and_count(
            _cholesky_factorize(moments, least_spreads), improved
        )
        if step and not moving:
            break
    return measure(points, "left").select("row.*", "distance")


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, terms))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The inverse of `chi_square_cdf`, by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, degrees) < probability:
            low = middle
        else:
            high = middle
    return high


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for j, i in combinations_with_replacement(range(size), 2)]


def _initial_estimate(points: DataFrame, size: int) -> DataFrame:
    """Medians and a diagonal covariance. Rounding bounds the state of the exact percentiles."""
    quartiles = (
        f"percentile(round(x{i}, 2), array(0.25, 0.5, 0.75)) AS q{i}"
        for i in range(size)
    )

    def covariance(i: int, j: int) -> str:
        return f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D"

    return (
        points.groupBy("group")
        .agg(F.count("*").alias("n"), *map(F.expr, quartiles))
        .selectExpr(
            "group",
            "n",
            *(f"q{i}[1] AS mean{i}" for i in range(size)),
            *(f"{covariance(i, j)} AS cov{i}_{j}" for i, j in _lower_triangle(size)),
        )
    )


def _concentration_step(measured: DataFrame, size: int, support: float) -> DataFrame:
    """The moments of each group's nearest rows. The bin at the edge counts in part."""
    pairs = _lower_triangle(size)
    terms = {f"sum{i}": f"x{i}" for i in range(size)}
    terms |= {f"sum{i}_{j}": f"x{i} * x{j}" for i, j in pairs}
    sums = (F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    # Trimming shrinks the covariance of a normal sample by this known factor.
    shrinkage = chi_square_cdf(chi_square_quantile(support, size), size + 2) / support
    whole = Window.partitionBy("group")
    nearer = F.sum("rows").over(whole.orderBy("bin")) - F.col("rows")
    missing = F.ceil(support * F.col("n")) - nearer
    return (
        measured.groupBy(
            "group",
            "n",
            F.col("log_det").alias("earlier_log_det"),
            F.floor(F.log1p("distance") * _BINS_PER_UNIT).alias("bin"),
        )
        .agg(F.count("*").alias("rows"), *sums)
        .withColumn("share", F.least(F.lit(1.0), missing / F.col("rows")))
        .where("share > 0")
        .groupBy("group", "n", "earlier_log_det")
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * rows) AS {name}")
                for name in terms
            )
        )
        .selectExpr(
            "group",
            "n",
            "earlier_log_det",
            *(f"sum{i} AS mean{i}" for i in range(size)),
            *(
                f"(sum{i}_{j} - sum{i} * sum{j}) / {shrinkage}D AS cov{i}_{j}"
                for i, j in pairs
            ),
        )
    )


def _cholesky_factorize(
    moments: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Replace each covariance matrix by its Cholesky factor and its log-determinant."""
    size = len(least_spreads)

    def remainder(i: int, j: int) -> str:
        return " - ".join(
            [f"cov{i}_{j}", *(f"root{i}_{k} * root{j}_{k}" for k in range(j))]
        )

    for j, spread in enumerate(least_spreads):
        floor = f"{spread**2}D * (1 + {_SMALL_GROUP_ROWS} / n)"
        moments = moments.selectExpr(
            "*", f"sqrt({remainder(j, j)} + {floor}) AS root{j}_{j}"
        )
        below = (
            f"({remainder(i, j)}) / root{j}_{j} AS root{i}_{j}"
            for i in range(j + 1, size)
        )
        moments = moments.selectExpr("*", *below)
    log_det = " + ".join(f"2 * ln(root{j}_{j})" for j in range(size))
    covariances = (f"cov{i}_{j}" for i, j in _lower_triangle(size))
    return moments.selectExpr("*", f"{log_det} AS log_det").drop(*covariances)


def _with_distance(joined: DataFrame, size: int) -> DataFrame:
    """Whiten each point by forward substitution, and take its squared length."""
    for i in range(size):
        centred = " - ".join(
            [f"x{i}", f"mean{i}", *(f"root{i}_{k} * z{k}" for k in range(i))]
        )
        joined = joined.selectExpr("*", f"({centred}) / root{i}_{i} AS z{i}")
    return joined.selectExpr(
        "*", " + ".join(f"z{i} * z{i}" for i in range(size)) + " AS distance"
    )
