"""Reject documents by fixed rules and as multivariate outliers, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.robust_covariance import chi_square_quantile, add_robust_distances
from boardwatch.llm.texts import nest_row, unnest_row
from boardwatch.sources.workspace import save

_REPEAT_WORDS = 8

# Each statistic, transformed to be roughly normal, with the least spread that it is taken to have.
# Most texts have no symbol and no repeat at all, and a few of either must not make one an outlier.
_FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.04,
    "sqrt(n_symbols / n_words)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.17,
    "sqrt(n_repeat_words / n_words)": 0.17,
}

_WINDOW_STARTS_SQL = f"sequence(1, size(words) - {_REPEAT_WORDS - 1})"
_HAS_REPEAT_SQL = f"""size(hashes) > {_REPEAT_WORDS} AND size(hashes) - {_REPEAT_WORDS - 1} > size(
    array_distinct(transform({_WINDOW_STARTS_SQL}, at -> xxhash64(slice(hashes, at, {_REPEAT_WORDS})))))"""
_SORTED_WINDOWS_SQL = f"""sort_array(transform({_WINDOW_STARTS_SQL},
    at -> struct(array_join(slice(words, at, {_REPEAT_WORDS}), ' ') AS phrase, at AS at)))"""
_REPEAT_POSITIONS_SQL = """sort_array(filter(windows, (w, i) ->
    w.phrase <=> get(windows, i - 1).phrase OR w.phrase <=> get(windows, i + 1).phrase).at)"""
_REPEAT_COVERAGE_SQL = f"""aggregate(transform(repeated_at,
    (at, i) -> least(at - get(repeated_at, i - 1), {_REPEAT_WORDS})), 0L, (n, more) -> n + more)"""

STATISTICS = {
    "n_words": "size(hashes)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEAT_COVERAGE_SQL,
    "n_distinct_words": "size(array_distinct(hashes))",
}


def add_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each whole text. A null text has none of anything.

    Words are separated by ASCII white space, and `word_chars` counts their code points. Symbols are
    `#*$%&|<>`. Only lines with a word count, and `n_dup_lines` of them equal an earlier one.
    `n_repeat_words` lie in a run of eight words that the text has more than once.
    """
    # Hashes rule out repeats in most texts. The others have their windows compared as strings.
    windows = f"if({_HAS_REPEAT_SQL}, {_SORTED_WINDOWS_SQL}, array())"
    parsed = (
        nest_row(documents, text=F.coalesce("text", F.lit("")))
        .selectExpr(
            "*",
            r"array_remove(split(text, r'[\x20\x09-\x0D]'), '') AS words",
            r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
        )
        .selectExpr("*", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", f"{windows} AS windows")
        .selectExpr("*", f"{_REPEAT_POSITIONS_SQL} AS repeated_at")
    )
    return unnest_row(
        parsed, **{name: F.expr(sql).cast("long") for name, sql in STATISTICS.items()}
    )


def evaluate_quality_rules(
    statistics: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.9999,
) -> DataFrame:
    """Add `base_failed`, the squared Mahalanobis `distance`, and `kept` to `text_statistics`.

    Texts that are too short or repetitive fail outright, and have no distance. The others are
    measured against the minimum-covariance-determinant estimate of their group `by`, and are kept
    within the chi-square quantile `confidence`. Null is a group value like any other, every
    repeated row counts, and a group of one is kept. The rows are stored once, so drop columns that
    are not needed afterwards, above all the text.
    """
    failed = F.expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    rows = save(statistics.drop("distance", "kept").withColumn("base_failed", failed))
    features = [F.when(~F.col("base_failed"), F.expr(feature)) for feature in _FEATURES]
    cutoff = chi_square_quantile(confidence, len(features))
    return add_robust_distances(
        rows, by, features, list(_FEATURES.values())
    ).withColumn("kept", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
