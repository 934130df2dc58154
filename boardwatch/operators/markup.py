"""Extract element text and attributes from a single page of possibly malformed HTML.

Where an unclosed element ends depends on the surrounding elements, which Spark's regular
expressions cannot determine. This helper runs that parsing step inside Spark tasks; `extract`
handles the rest of the extraction.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from html import unescape
from html.entities import html5
from typing import NamedTuple

# HTML void elements, which never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        ((?: /[a-zA-Z] | ((?i:script|style))(?=[\s/>]) | [a-zA-Z] ) {_ATTRIBUTES}) >  # a tag,
        (?(2) (?: (?<!/>) (.*?) (?=</(?i:\2)[\s/>]|\Z) )? )  # with the code of a script or style
      | !--.*?(?:-->|\Z)  # a comment
      | /?[a-zA-Z].*  # a tag that was cut off
      | [!?/][^>]*>?  # a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
# `_MARKUP.split` returns text segments interleaved with the three capture groups above.
_STRIDE = _MARKUP.groups + 1
_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_ENTITY = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]+[;=]?))", re.ASCII)
# Oversized numeric character references can exceed Python's integer string conversion limit,
# and no valid code point needs this many digits.
_ENDLESS_NUMBER = re.compile("&#[0-9]{600,};?")


class Tag(NamedTuple):
    """Selector that defines which elements to match and which value to extract.

    `name`, `css_class` and `having` filter the elements; `having` is an attribute that must be
    present ("href") or have a given value ("type=text/css"). The element's text is extracted,
    unless `attribute` names an attribute or `code` requests the raw content of a script or style.
    If `every` is set, all matches are returned as a list instead of only the first.
    """

    name: str | None = None
    css_class: str | None = None
    having: str | None = None
    attribute: str | None = None
    code: bool = False
    every: bool = False

    @property
    def reads_text(self) -> bool:
        return not (self.attribute or self.code)

    def matches(self, name: str, attributes: dict[str, str]) -> bool:
        if self.name and self.name != name:
            return False
        if self.css_class not in (
            None,
            *_CLASS_NAME.findall(attributes.get("class", "")),
        ):
            return False
        required_attr, _, expected_value = (self.having or "").partition("=")
        if expected_value:
            return (
                attributes.get(required_attr, "").strip().lower()
                == expected_value.lower()
            )
        return not required_attr or required_attr in attributes


def element_reader(selectors: Sequence[Tag]) -> Callable[[str], list[list[str | None]]]:
    """Return a function that extracts each selector's values from a page in a single pass."""
    first_matches_only = not any(selector.every for selector in selectors)

    # Pages from the same site share a template, so most tags are cache hits.
    @lru_cache(maxsize=4096)
    def classify_tag(tag: str | None) -> tuple[str | None, bool, list]:
        """Return the element a tag opens or closes, a closing flag and the matching selectors."""
        if tag is None:
            return None, False, []
        name, attributes, has_content = _parse_tag(tag)
        if tag[0] == "/":
            return name, True, []
        matches = [
            (index, selector, attributes.get(selector.attribute))
            for index, selector in enumerate(selectors)
            if selector.matches(name, attributes)
        ]
        return name if has_content else None, False, matches

    def extract_values(html: str) -> list[list[str | None]]:
        parts = _MARKUP.split(_ENDLESS_NUMBER.sub("\ufffd", html))
        text_segments = parts[::_STRIDE]
        results = [[] for _ in selectors]
        open_tags, open_counts = [], {}
        capture_stack = (
            []
        )  # Per open match: (depth, output list, value index, text start index)

        def finish_capture(end: int) -> None:
            _, values, value_index, start = capture_stack.pop()
            values[value_index] = "".join(map(unescape, text_segments[start:end]))

        for pos, (name, is_closing, matches) in enumerate(
            map(classify_tag, parts[1::_STRIDE]), 1
        ):
            if is_closing:
                if open_counts.get(name):
                    # Closing an element implicitly closes any unclosed descendants.
                    while (inner_tag := open_tags.pop()) != name:
                        open_counts[inner_tag] -= 1
                    open_counts[name] -= 1
                    while capture_stack and capture_stack[-1][0] >= len(open_tags):
                        finish_capture(pos)
                        if first_matches_only and not capture_stack and all(results):
                            return results
                continue
            for index, selector, attribute_value in matches:
                values = results[index]
                if selector.every or not values:
                    if name and selector.reads_text:
                        capture_stack.append((len(open_tags), values, len(values), pos))
                    values.append(
                        parts[pos * _STRIDE - 1] if selector.code else attribute_value
                    )
            if name:
                open_tags.append(name)
                open_counts[name] = open_counts.get(name, 0) + 1
        while capture_stack:
            finish_capture(len(text_segments))
        return results

    return extract_values


def _parse_tag(tag: str) -> tuple[str, dict[str, str], bool]:
    """Return a tag's name, its attributes and whether its element can have content."""
    name_match = _NAME.match(tag)
    name = name_match[1].lower()
    attributes = {}
    end = name_match.end()
    for attr_match in _ATTRIBUTE.finditer(tag, end):
        value = attr_match[2] or attr_match[3] or attr_match[4] or ""
        end = attr_match.end()
        decoded = _ENTITY.sub(_decode_in_attribute, value) if "&" in value else value
        attributes.setdefault(attr_match[1].lower(), decoded)
    return name, attributes, name not in _VOID and not tag[end:].endswith("/")


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode an entity as browsers do in attributes, preserving query parameters like `&copy=1`."""
    return unescape(entity[0]) if entity[1] is None or entity[1] in html5 else entity[0]
