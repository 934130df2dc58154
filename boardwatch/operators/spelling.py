"""Correct rare phrases to more frequent ones that differ by a single typo.

Uses symmetric delete matching: two phrases match if deleting at most one letter from each makes
them equal. Phrases are grouped by deletion variant, and only the most frequent in each group is a
correction candidate, which avoids pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.chains import follow_chains

# Matches each letter in a word of at least four letters.
_IN_LONG_WORD = r"(?=\p{L}{4})\p{L}|(?<=\p{L})\G\p{L}"


def correct_spelling(
    phrases: DataFrame, weight_ratio: float = 3.0, prefixes: Sequence[str] = ()
) -> DataFrame:
    """Add a `corrected` column to distinct, lowercase `phrase` values that each have a `weight`.

    A phrase is only corrected to one with more than `weight_ratio` times its weight, and
    corrections are applied transitively. Matching ignores spaces and one of `prefixes` attached to
    the first word. Short words allow a missing letter but not a substitution, since "bi" is not a
    misspelling of "ai".
    """
    # A phrase produces one variant per letter, so variants store its hash instead of its text.
    hashed_phrases = phrases.withColumn("node", F.unhex(F.md5("phrase")))
    variants = _deletion_variants(hashed_phrases, prefixes)
    best_candidate = F.expr("max(struct(weight, node)) AS best")
    corrections = (
        variants.where("asks")
        .join(variants.where("offers").groupBy("form").agg(best_candidate), "form")
        .where(f"best.weight > {weight_ratio} * weight")
        .groupBy("node")
        .agg(F.expr("max(best).node AS target"))
    )
    phrase_lookup = hashed_phrases.selectExpr("node AS reached", "phrase AS corrected")
    resolved = follow_chains(corrections).join(phrase_lookup, "reached")
    return hashed_phrases.join(resolved, "node", "left").selectExpr(
        *phrases.columns, "coalesce(corrected, phrase) AS corrected"
    )


def _deletion_variants(phrases: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return hashed variants, flagged as correction sources (`asks`) and targets (`offers`)."""
    original = phrases.selectExpr(
        "node", "weight", "phrase AS form", "true AS asks", "true AS offers"
    )
    stripped_form = F.regexp_replace("form", rf"\A(?:{'|'.join(prefixes)})", "")
    without_prefix = original.withColumns(
        {"form": stripped_form, "offers": F.lit(False)}
    )
    deletions = (
        phrases.withColumn("masked", F.regexp_replace("phrase", _IN_LONG_WORD, "_"))
        .selectExpr("*", "posexplode(split(phrase, '')) AS (position, letter)")
        .where(F.col("letter").rlike(r"\p{L}"))
        .selectExpr(
            "node",
            "weight",
            "overlay(phrase, '', position + 1, 1) AS form",
            "substring(masked, position + 1, 1) = '_' AS asks",
            "true AS offers",
        )
    )
    variants = original.union(without_prefix).union(deletions)
    return variants.withColumn("form", F.expr("unhex(md5(replace(form, ' ')))"))
