"""Text normalization, so that formatting noise is not reported as a change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any run of Unicode whitespace except a single ASCII space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"(?U)\s(?:\s+|(?<! ))"


def collapse_space(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Collapse whitespace and replace blank strings with null."""
    return empty_to_null(collapse_space(text))


def clean_list(texts: Column | str) -> Column:
    """Collapse whitespace in each array element and drop blanks. Return null if none remain."""
    non_blank = F.filter(F.transform(texts, collapse_space), lambda text: text != "")
    return F.nullif(non_blank, F.array())


def fold_label(text: Column | str) -> Column:
    """Lowercase and trim a title or tag for comparison."""
    return F.lower(F.trim(text))


def tag_set(tags: Column | str) -> Column:
    """Normalize, deduplicate and sort tags, dropping null and empty ones. Never returns null."""
    normalized = F.array_except(
        F.transform(tags, fold_label), F.expr("array('', NULL)")
    )
    return F.coalesce(F.sort_array(normalized), F.array())


def words(text: Column | str) -> Column:
    """Tokenize into lowercase runs of Unicode letters and digits. Null gives an empty array."""
    # Replace separators first, since lowercasing a letter can produce a combining mark.
    normalized = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N} ]+", " "))
    return F.coalesce(F.array_remove(F.split(normalized, " "), ""), F.array())
