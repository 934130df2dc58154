"""Quality rule tests. Low-quality samples are generated by corrupting synthetic text."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardwatch.llm.quality_rules import (
    STATISTICS,
    evaluate_quality_rules,
    add_text_statistics,
)
from boardwatch.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    add_robust_distances,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, executed_plan, frame, rows_of

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def compute_text_stats(text: str) -> tuple:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols, n_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    n_chars = len("".join(words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
        len(set(words)),
    )


def test_statistics_match_reference_implementation(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a\n\n \na\na\r\na \n<#>\x0b|\xa0x",
        f"{generate_text(1, 7)} x {generate_text(1, 7)}",
    ]
    texts += [
        f"{generate_text(1, 12)} x {generate_text(2, 30)}\n{generate_text(1, 9)}",
        (generate_text(3, 5) + "\n") * 4000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = add_text_statistics(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", *STATISTICS),
        [(n, *compute_text_stats(t or "")) for n, t in rows],
    )
    assert_extra_columns_preserved(result)
    assert not re.search("Python|Arrow", executed_plan(result))


def test_known_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.5, 5) == pytest.approx(4.3515, abs=1e-4)


def test_robust_distances_detect_outliers_at_20_percent_contamination(spark):
    rng = np.random.default_rng(0)
    points = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 1000)
    points[:200] = rng.normal([2, -2], 0.2, (200, 2))
    support_indices = np.arange(200, 950)
    consistency_factor = chi_square_cdf(chi_square_quantile(0.75, 2), 4) / 0.75
    for _ in range(30):
        centred = points - points[support_indices].mean(axis=0)
        precision = np.linalg.inv(
            np.cov(points[support_indices].T, bias=True) / consistency_factor
        )
        expected = (centred @ precision * centred).sum(axis=1)
        support_indices = np.argsort(expected)[:750]
    points_df = frame(
        spark,
        "n INT, x DOUBLE, y DOUBLE",
        [(n, *point) for n, point in enumerate(points)],
    )
    result = add_robust_distances(
        points_df, [], [F.col("x"), F.col("y")], [1e-3, 1e-3], tolerance=1e-3
    )
    distances = result.toPandas().sort_values("n").distance.to_numpy()
    assert distances == pytest.approx(expected, rel=0.03, abs=0.05)
    assert distances[:200].min() > distances[200:].max()


def test_detects_outliers_per_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(n, generate_text(n, 80 + n), "en", "news") for n in range(60)]
    rows += [
        (n, generate_tabular_text(n), "en", "news" if n < 68 else None)
        for n in range(60, 100)
    ]
    rows += [
        (100, generate_text(0, 19), "en", "news"),
        (101, (generate_text(0, 10) + " ") * 3, "en", "news"),
    ]
    rows += [
        (
            102,
            "".join(f"{word} " * 6 for word in generate_text(0, 9).split()),
            "en",
            "news",
        )
    ]
    result = evaluate_quality_rules(
        add_text_statistics(documents(spark, [*rows, *EDGE_CASE_ROWS], SCHEMA))
    )
    quality_flags = rows_of(result.select("doc_id", "base_failed", "kept"))
    assert len(quality_flags) == len(rows) + len(EDGE_CASE_ROWS)
    assert {n for n, base_failed, _ in quality_flags if base_failed} == {
        100,
        101,
        900,
        901,
        902,
        906,
        -1,
        None,
    }
    assert {
        n
        for n, base_failed, is_kept in quality_flags
        if not base_failed and not is_kept
    } == {
        *range(60, 68),
        102,
        907,
    }
    assert_extra_columns_preserved(result, replaced=["distance", "kept"])


def test_empty_input(spark):
    assert_rows_equal(
        evaluate_quality_rules(add_text_statistics(documents(spark, [], SCHEMA))), []
    )
