"""Extract the main text of web pages as their maximum-scoring subsequence.

Words have positive scores and tags have negative scores. A single linear scan finds the token span
with the highest sum. See Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation" (WWW 2009).

Weights are learned from labelled pages. If tokens with a given feature are content with probability
p, a word with that feature scores -log(1 - p) and a tag scores log(p).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.page_tokens import BOILERPLATE, UNMARKED, Token, tokenize_page
from boardwatch.llm.texts import decode_texts, text_udf, utf8

# Elements with their own weights. All others share one, which bounds the model size.
_WEIGHTED_TAGS = frozenset(
    f"""a article b blockquote body br code dd div dl dt em figcaption figure h1 h2 h3 h4 h5 h6 hr i
    img li main ol p pre section span strong table td th tr ul {BOILERPLATE}""".split()
)
_COUNTS_SCHEMA = (
    "zone string, is_word boolean, name string, is_content boolean, tokens long"
)


class TokenFeature(NamedTuple):
    """A token's feature key. `zone` is inside or outside the declared article, or unknown."""

    zone: str
    is_word: bool
    name: str


class TokenWeights:
    """Scores per token feature, estimated from counts of (feature, is_content).

    Rare features are smoothed towards their zone's content rate. Without counts, word and tag
    scores cancel out.
    """

    def __init__(self, counts: Mapping[tuple[TokenFeature, bool], int] | None = None):
        counts, zone_counts = Counter(counts), Counter()
        for (feature, is_content), n_tokens in counts.items():
            zone_counts[feature.zone, is_content] += n_tokens
        self.scores = {}
        for zone in ("inside", "outside", "unknown"):
            total = zone_counts[zone, True] + zone_counts[zone, False]
            prior = (
                0.5
                if zone == "unknown"
                else (zone_counts[zone, True] + 1) / (total + 2)
            )
            for name in (*_WEIGHTED_TAGS, "other"):
                word = TokenFeature(zone, True, name)
                tag = TokenFeature(zone, False, name)
                self.scores[word] = math.log1p(_smoothed_odds(counts, word, prior))
                self.scores[tag] = -math.log1p(1 / _smoothed_odds(counts, tag, prior))


def fit_token_weights(pages: DataFrame, label_col: str | None = None) -> TokenWeights:
    """Fit weights by counting how often each token feature is content in the labelled `pages`.

    `label_col` optionally holds a page's ground-truth main text. If it is omitted or the value is
    null, the page's `article` or `main` element provides the label; pages with neither are skipped.
    Each page is also counted under the unknown zone, to score pages that have no such element.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, label in zip(batch["html"], batch["truth"]):
                _count_page_features(
                    html.as_py().decode(errors="replace"), label.as_py(), counts
                )
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {**feature._asdict(), "is_content": is_content, "tokens": n_tokens}
                    for (feature, is_content), n_tokens in counts.items()
                ]
            )

    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    labelled = pages.select(utf8("html").alias("html"), label.alias("truth"))
    partial_counts = labelled.mapInArrow(count_features, _COUNTS_SCHEMA)
    totals = (
        partial_counts.groupBy(*TokenFeature._fields, "is_content")
        .sum("tokens")
        .collect()
    )
    return TokenWeights(
        {(TokenFeature(*key), is_content): n for *key, is_content, n in totals}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add `text`, the main text of each row's `html`, without a shuffle.

    Blocks are joined by a blank line, and whitespace within a block is collapsed to one space.
    Scripts, styles and declared boilerplate are excluded even within the highest-scoring span. Null
    pages and pages without words produce an empty string. Rows are processed independently.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in decode_texts(htmls)],
            pa.string(),
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")(utf8("html")))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring span, extended to block boundaries."""
    tokens = tokenize_page(html)
    start, end = find_max_subarray(
        weights.scores[feature] * n for feature, n in _iter_features(tokens)
    )
    blocks = (
        text
        for first, last, text in _iter_text_blocks(tokens)
        if first < end and last >= start
    )
    return "\n\n".join(blocks)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray; empty if no score is positive."""
    best_sum, bounds = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum, bounds = running_sum, (start, i + 1)
    return bounds


def _smoothed_odds(counts: Counter, feature: TokenFeature, prior: float) -> float:
    return (counts[feature, True] + prior) / (counts[feature, False] + 1 - prior)


def _iter_features(tokens: list[Token]) -> Iterator[tuple[TokenFeature, int]]:
    """Yield each token's feature and the number of words or tags it represents."""
    max_mark = max(
        (mark for _, text, mark in tokens if text and text.strip()), default=UNMARKED
    )
    for name, text, mark in tokens:
        zone = (
            "unknown"
            if max_mark == UNMARKED
            else "inside" if mark >= max_mark else "outside"
        )
        feature = TokenFeature(
            zone, text is not None, name if name in _WEIGHTED_TAGS else "other"
        )
        yield feature, 1 if text is None else len(text.split())


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the first token index, last token index and text of each block that has words."""
    for _, group in groupby(range(len(tokens)), lambda i: tokens[i].ends_block):
        indices = list(group)
        if words := "".join(tokens[i].text or "" for i in indices).split():
            yield indices[0], indices[-1], " ".join(words)


def _count_page_features(html: str, label: str | None, counts: Counter) -> None:
    tokens = tokenize_page(html)
    content_range = None
    if label is not None:
        expected = {" ".join(block.split()) for block in label.split("\n\n")}
        spans = [
            (first, last)
            for first, last, text in _iter_text_blocks(tokens)
            if text in expected
        ]
        content_range = range(spans[0][0], spans[-1][1] + 1) if spans else range(0)
    for i, (feature, n) in enumerate(_iter_features(tokens)):
        if content_range is None and feature.zone == "unknown":
            return
        is_content = (
            feature.zone == "inside" if content_range is None else i in content_range
        )
        for zone in {feature.zone, "unknown"}:
            counts[TokenFeature(zone, feature.is_word, feature.name), is_content] += n
