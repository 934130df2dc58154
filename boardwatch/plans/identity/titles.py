"""Map job title variants to canonical roles.

Titles are split into parts, rare parts are spell-corrected to common ones, and a glossary expands
abbreviations and translates foreign terms. The role is the part, or pair of adjacent parts, that is
most common as a full title. All steps after the first aggregation operate on distinct titles.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from unicodedata import east_asian_width

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import collapse_space
from boardwatch.operators.dedupe import last_rows
from boardwatch.operators.joins import salted_join
from boardwatch.operators.spelling import correct_spelling
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import save

# Title prefixes and suffixes that indicate seniority, work location or urgency.
SENIORITY_LEVELS = (
    "senior sr junior jr lead staff principal associate graduate trainee".split()
)
GRADES = "i ii iii iv".split()
TITLE_QUALIFIERS = "urgent remote hybrid onsite".split()

# Maps abbreviations and foreign terms to their English equivalents. In job titles, AI and machine
# learning are treated as synonyms.
GLOSSARY = {
    "ai": "machine learning",
    "artificial intelligence": "machine learning",
    "bi": "business intelligence",
    "cv": "computer vision",
    "db": "database",
    "dev": "developer",
    "eng": "engineer",
    "mgr": "manager",
    "ml": "machine learning",
    "nlp": "natural language processing",
    "analyste": "analyst",
    "données": "data",
    "développeur": "developer",
    "ia": "machine learning",
    "ingénieur": "engineer",
    "analista": "analyst",
    "científico": "scientist",
    "datos": "data",
    "de": "",
    "ingeniero": "engineer",
    "entwickler": "developer",
    "ingenieur": "engineer",
    "ki": "machine learning",
    "アナリスト": "analyst",
    "エンジニア": "engineer",
    "サイエンティスト": "scientist",
    "データ": "data",
    "機械学習": "machine learning",
}

# A pair of parts is more specific than one part, so prefer it unless it is this many times rarer.
_PAIR_PREFERENCE = 10
_SEPARATOR_PATTERN = r"[,;:|()\[\]–—]| [-/] "
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}+#&]+"


def group_title_variants(
    spark: SparkSession, data_dir: str, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Return each distinct title with its `role` and the number of `jobs` that have used it.

    `glossary` maps lowercase abbreviations and foreign terms to their replacements.
    """
    snapshots = read_table(spark, data_dir, "job_snapshots").where("title IS NOT NULL")
    titles = snapshots.groupBy("title").agg(F.count_distinct("job_key").alias("jobs"))
    return assign_roles(titles, glossary)


def assign_roles(
    titles: DataFrame, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Add a `role` column to distinct `title` values weighted by `jobs`.

    Each role is named after its most common spelling. If no part of a title occurs as a title on
    its own, all parts together form the role. Titles with no words get a null role.
    """
    derived_cols = {"id": F.unhex(F.md5("title")), "parts": split_title(F.col("title"))}
    titles = save(titles.withColumns(derived_cols))
    candidates = save(_build_candidate_phrases(titles, glossary))
    with_support = salted_join(
        candidates,
        _compute_support(candidates),
        ["meaning"],
        spread_by="id",
        how="left",
    )
    score = F.expr("greatest(support, 0) * preference")
    best_candidates = last_rows(
        with_support, ["id"], [score, F.length("phrase"), "phrase"]
    )
    resolved = save(
        titles.join(best_candidates.select("id", "phrase", "meaning"), "id", "left")
    )
    title = collapse_space("title")
    is_exact_match = F.lower(title) == F.col("phrase")
    spelling = F.when(is_exact_match, title).otherwise(F.initcap("phrase"))
    phrases = resolved.where("meaning IS NOT NULL").groupBy("meaning", "phrase")
    role_names = (
        phrases.agg(
            F.max_by(spelling, F.struct(is_exact_match, "jobs", title)).alias("role"),
            F.expr(
                "struct(sum(IF(size(parts) = 1, jobs, 0)), sum(jobs), phrase) AS weight"
            ),
        )
        .groupBy("meaning")
        .agg(F.max_by("role", "weight").alias("role"))
    )
    with_roles = salted_join(
        resolved, role_names, ["meaning"], spread_by="title", how="left"
    )
    return with_roles.select("title", "role", "jobs")


def _build_candidate_phrases(
    titles: DataFrame, glossary: Mapping[str, str]
) -> DataFrame:
    """Return `phrase` and `meaning` for each part, each adjacent pair, and all parts combined."""
    parts = titles.selectExpr("id", "jobs", "posexplode(parts) AS (position, phrase)")
    weights = parts.groupBy("phrase").agg(F.sum("jobs").alias("weight"))
    normalized_phrases = correct_spelling(weights, prefixes=SENIORITY_LEVELS).select(
        "phrase", _expand_glossary_terms("corrected", glossary).alias("words")
    )

    def build_candidate(parts_expr: str, preference: int) -> str:
        return f"""named_struct('phrase', array_join({parts_expr}.phrase, ' '),
            'words', flatten({parts_expr}.words), 'preference', {preference})"""

    singles = f"transform(parts, part -> {build_candidate('array(part)', 1)})"
    pair = build_candidate("slice(parts, i + 1, 2)", _PAIR_PREFERENCE)
    pairs = f"transform(slice(parts, 2, size(parts)), (part, i) -> {pair})"
    all_parts = f"slice(array({build_candidate('parts', _PAIR_PREFERENCE)}), 1, int(size(parts) > 2))"
    return (
        salted_join(parts, normalized_phrases, ["phrase"], spread_by="id")
        .groupBy("id", "jobs")
        .agg(
            F.expr("array_sort(collect_list(struct(position, phrase, words))) AS parts")
        )
        .withColumn("n_parts", F.size("parts"))
        .selectExpr(
            "id", "jobs", "n_parts", f"inline({singles} || {pairs} || {all_parts})"
        )
        .withColumn("meaning", F.array_join(F.sort_array("words"), " "))
    )


def _compute_support(candidates: DataFrame) -> DataFrame:
    """Count the jobs that have each `meaning` as their full title.

    A generic word such as "manager" is penalized for every longer title that ends with it, since
    that indicates it is shared by several roles.
    """
    votes_expr = "stack(2, meaning, jobs, IF(size(words) > 1, element_at(words, -1), NULL), -jobs)"
    votes = candidates.where("n_parts = 1").selectExpr(
        f"{votes_expr} AS (meaning, vote)"
    )
    return votes.dropna().groupBy("meaning").agg(F.sum("vote").alias("support"))


def split_title(title: Column) -> Column:
    """Split a title into distinct lowercase parts, stripping seniority, grades and qualifiers.

    "Urgent: Senir Data Analyst II (Billing)" yields "data analyst" and "billing".
    """
    # Longer seniority words also match with one wrong or missing letter.
    typos = (
        f"{w[:i]}.?{w[i + 1:]}"
        for w in SENIORITY_LEVELS
        if len(w) > 4
        for i in range(len(w))
    )
    prefixes = "|".join([*SENIORITY_LEVELS, *typos, *TITLE_QUALIFIERS])
    suffixes = "|".join([*GRADES, *TITLE_QUALIFIERS])
    affix_pattern = rf"\A(?:(?:{prefixes})(?: |\z))++|(?: (?:{suffixes})(?= |\z))++\z"

    def strip_punctuation(text: Column) -> Column:
        return F.trim(F.regexp_replace(text, _NON_WORD_PATTERN, " "))

    normalized = F.lower(collapse_space(title))
    parts = F.transform(
        F.split(normalized, _SEPARATOR_PATTERN),
        lambda part: F.regexp_replace(strip_punctuation(part), affix_pattern, ""),
    )
    non_empty_parts = F.nullif(F.array_except(parts, F.array(F.lit(""))), F.array())
    return F.coalesce(
        non_empty_parts, F.array_remove(F.array(strip_punctuation(normalized)), "")
    )


def _expand_glossary_terms(phrase_col: str, glossary: Mapping[str, str]) -> Column:
    """Split a phrase into words, replacing glossary terms with their expansions."""
    # Chinese and Japanese are written without spaces, so pad their terms before tokenizing.
    cjk_terms = [
        re.escape(term) for term in glossary if east_asian_width(term[0]) == "W"
    ]
    padded = (
        F.regexp_replace(phrase_col, "|".join(cjk_terms), " $0 ")
        if cjk_terms
        else phrase_col
    )
    multiword_terms = (rf"{re.escape(term)}(?!\S)" for term in glossary if " " in term)
    terms = F.regexp_extract_all(padded, F.lit("|".join([*multiword_terms, r"\S+"])), 0)
    lookup = F.create_map(
        *(F.lit(text) for entry in glossary.items() for text in entry)
    )
    lookup = lookup.cast("map<string, string>")
    translated = F.transform(
        terms, lambda term: F.split(F.coalesce(lookup[term], term), " ")
    )
    return F.array_remove(F.flatten(translated), "")
