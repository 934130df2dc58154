"""Resolve relative links and canonicalize URLs so that they are stable across snapshots."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that identify the traffic source rather than the page. `*` is a wildcard.
TRACKING_PARAMETERS = ("ref", "utm_*")

# An http or https scheme, optional userinfo, a non-empty host, and no whitespace anywhere.
_WEB_URL = r"\A(?=(?i:https?)://(?:[^/?#@]*+@)*+[^/?#:])(?U:\S*+)\z"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_AUTHORITY = r"(?://[^/?#]*+)?"
# The most common kind of link: a root-relative path with no dot segments to remove.
_PLAIN_PATH = r"\A(?!//)(?:/(?!\.)[^/]*+)++\z"
_UNMATCHED_BRACKET_IN_HOST = (
    r"\A//(?:[^/?#\]]*\[[^/?#\]]*+|[^/?#\[]*\][^/?#\[]*+)(?:[/?#]|\z)"
)


def is_web_url(url: Column) -> Column:
    """Check whether `url` is http(s), has a host and has no whitespace. Never returns null."""
    return F.coalesce(url.rlike(_WEB_URL), F.lit(False))


def canonical_url(
    url: Column, drop_params: Sequence[str] = TRACKING_PARAMETERS
) -> Column:
    """Canonicalize a URL for use as a page key. The URL must pass `is_web_url`.

    Scheme and host are lowercased, the fragment and `drop_params` are removed, and the remaining
    query parameters are sorted. The function is idempotent.
    """
    drop_regex = (
        "|".join(re.escape(name).replace(r"\*", "[^=]*") for name in drop_params)
        or "(?!)"
    )
    without_fragment = F.substring_index(url, "#", 1)
    without_query = F.substring_index(without_fragment, "?", 1)
    origin = F.substring_index(without_query, "/", 3)
    # Preserve the case of any userinfo before the host.
    scheme, user, host = (
        F.regexp_extract(origin, "(.*?//)(.*@)(.*)", n) for n in (1, 2, 3)
    )
    origin_with_user = F.when(
        origin.contains("@"), F.concat(F.lower(scheme), user, F.lower(host))
    )
    parameters = F.filter(
        F.split(F.substr(without_fragment, F.length(without_query) + 2), "&"),
        lambda parameter: parameter.rlike(rf"\A(?!\z|(?:{drop_regex})(?:=|\z))"),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"\A(?!\z)", "?"
    )
    # `concat_ws` is non-nullable. A nullable join key would be recomputed in the join's null check.
    return F.concat_ws(
        "",
        origin_with_user.otherwise(F.lower(origin)),
        F.substr(without_query, F.length(origin) + 1),
        F.when(without_fragment.contains("?"), query),
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` according to RFC 3986, section 5.2.

    An href with its own scheme is returned unchanged. Otherwise, the result is null if `base` is
    not absolute or the href has a malformed host.
    """

    def extract_from_base(pattern: str) -> Column:
        return F.regexp_extract(base, rf"\A{pattern}", 1)

    authority, path, suffix = (
        F.regexp_extract(href, rf"(?s)\A({_AUTHORITY})([^?#]*+)(.*)", group)
        for group in (1, 2, 3)
    )
    origin = F.when(
        href.startswith("//"), F.concat(extract_from_base(f"({_SCHEME})"), authority)
    ).otherwise(extract_from_base(f"({_SCHEME}{_AUTHORITY})"))
    base_dir = F.concat(
        extract_from_base(f"{_SCHEME}{_AUTHORITY}+([^?#]*)/"), F.lit("/")
    )
    full_path = F.when(href.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(href.rlike(rf"\A{_SCHEME}"), href)
        .when(
            ~base.rlike(rf"\A{_SCHEME}") | href.rlike(_UNMATCHED_BRACKET_IN_HOST), None
        )
        .when(href.rlike(r"\A(?:#|\z)"), F.concat(extract_from_base("([^#]*)"), href))
        .when(href.startswith("?"), F.concat(extract_from_base("([^?#]*)"), href))
        .when(href.rlike(_PLAIN_PATH), F.concat(origin, href))
        .otherwise(F.concat(origin, _remove_dot_segments(full_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.array(segment))
        )

    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.array_remove(
        F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/"), "."
    )
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
