"""Detect benchmark contamination in training documents using winnowing.

The minimum k-gram hash in each sliding window is kept as a fingerprint. Two texts that share a
full window of words therefore share a fingerprint at the same offset within it; see Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003).

Documents and benchmark items are joined on fingerprint. Each candidate match is then extended word
by word in both directions, so results are exact and hash collisions only affect run time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.hashing import Words, ngram_hashes, split_words, sliding_argmin
from boardwatch.llm.texts import (
    nest_row,
    document_key,
    flatten,
    concat_ranges,
    run_starts,
    text_udf,
    unnest_row,
    utf8,
)
from boardwatch.operators.joins import broadcast_if_small, prefilter_by_key
from boardwatch.sources.workspace import save, save_and_count

# Words are runs of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES_PATTERN = re.compile(_WORD_PATTERN.encode())
_IS_WORD_BYTE = np.array(
    [bool(_WORD_BYTES_PATTERN.match(bytes([byte]))) for byte in range(256)]
)

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = f"""doc struct<id: long, digest: long>,
    hit_spans {_SPANS_SCHEMA}, item_ids array<string>"""


class FingerprintScheme(NamedTuple):
    """Winnowing parameters: `gram`-word fingerprints that detect every match of `window` words."""

    window: int
    gram: int

    def for_item(self, num_words: int) -> FingerprintScheme:
        """Cap `window` and `gram` at the item's length, so a short item forms a single window."""
        return FingerprintScheme(min(self.window, num_words), min(self.gram, num_words))

    def select(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint positions and values. Windows never cross text boundaries."""
        hashes = ngram_hashes(words.hashes, self.gram)
        num_windows = np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], num_windows)
        positions = sliding_argmin(hashes, self.window - self.gram + 1)[window_starts]
        positions = positions[run_starts(positions)]
        return positions, hashes[positions].view(np.int64)


def count_words(column: str = "text") -> Column:
    """Count the words in each text. Return 0 for null."""

    def count_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        is_word_byte = _IS_WORD_BYTE.take(data)
        follows_word_byte = np.append(False, is_word_byte)
        follows_word_byte[offsets] = False
        word_starts = np.flatnonzero(is_word_byte & ~follows_word_byte[:-1])
        return pa.array(np.diff(np.searchsorted(word_starts, offsets)), pa.int64())

    return text_udf(count_batch, "long")(utf8(column))


def flag_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Add `hit_spans`, `n_hit` and `item_ids`, describing each document's benchmark overlap.

    A word is a hit if it is part of a match with `window` consecutive words of a benchmark item
    (`item_id`, `text`), or with all of a shorter item. Spans are maximal, end-exclusive ranges of
    word positions. `item_ids` lists the distinct IDs as sorted strings; an item with a null ID
    still matches but is not listed. Null texts have no words, and rows with null or duplicate IDs
    are each evaluated on their own text.
    """
    hits_df = find_benchmark_spans(documents_df, benchmark_df, window, gram)
    spans = F.coalesce("hit_spans", F.array().cast(_SPANS_SCHEMA))
    return unnest_row(
        nest_row(documents_df, doc=document_key()).join(hits_df, "doc", "left"),
        hit_spans=spans,
        n_hit=F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        item_ids=F.coalesce("item_ids", F.array().cast("array<string>")),
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Drop documents in which `flag_contamination` finds a hit, leaving other rows unchanged."""
    hits_df = find_benchmark_spans(documents_df, benchmark_df, window, gram)
    keys_df = broadcast_if_small(*save_and_count(hits_df.select("doc")), row_bytes=64)
    return (
        nest_row(documents_df, doc=document_key())
        .join(keys_df, "doc", "left_anti")
        .select("row.*")
    )


def find_benchmark_spans(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return `hit_spans` and `item_ids` for each contaminated document, keyed by `doc`."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be from 1 to window")
    scheme = FingerprintScheme(window, gram)
    item_id = F.col("item_id").cast("string").alias("item_id")
    items_df = benchmark_df.select(
        F.xxhash64("item_id", "text").alias("item"),
        F.struct(item_id, utf8().alias("text")).alias("content"),
        F.least(count_words(), F.lit(window)).alias("window"),
    ).where("window > 0")
    schemes = [
        scheme.for_item(n) for (n,) in items_df.select("window").distinct().collect()
    ]
    item_fingerprints_df, row_count = save_and_count(
        items_df.select("item", _item_fingerprints(scheme).alias("found"))
        .select("item", F.explode("found").alias("fingerprint"))
        .distinct()
    )
    texts_df = documents_df.select(document_key().alias("doc"), utf8().alias("text"))
    candidates_df = save(
        texts_df.select(
            "doc", _document_fingerprints(schemes or [scheme]).alias("found")
        )
        .select("doc", F.explode(F.array_distinct("found")).alias("fingerprint"))
        .join(
            broadcast_if_small(item_fingerprints_df, row_count, row_bytes=32),
            "fingerprint",
        )
        .select("doc", "item")
        .distinct()
    )
    candidate_items_df = (
        candidates_df.join(items_df, "item")
        .groupBy("doc")
        .agg(F.collect_set("content").alias("items"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["items"])
            matches = [
                _match_items(text.as_py(), items.as_py(), scheme)
                for text, items in pairs
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "hit_spans": pa.array([spans for spans, _ in matches], _SPANS),
                    "item_ids": pa.array(
                        [ids for _, ids in matches], pa.list_(pa.string())
                    ),
                }
            )

    candidate_texts_df = prefilter_by_key(
        texts_df, candidates_df, "doc"
    ).dropDuplicates(["doc"])
    hits_df = candidate_texts_df.join(candidate_items_df, "doc").mapInArrow(
        verify_candidates, _HITS_SCHEMA
    )
    return hits_df.where("size(hit_spans) > 0")


def _tokenize_words(texts: pa.Array) -> Words:
    data, offsets = flatten(texts)
    return split_words(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets, _IS_WORD_BYTE
    )


def _item_fingerprints(scheme: FingerprintScheme) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        items = (_tokenize_words(texts[row : row + 1]) for row in range(len(texts)))
        fingerprints = [
            scheme.for_item(len(words.hashes)).select(words)[1] for words in items
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return text_udf(fingerprint_batch, "array<long>")("content.text")


def _document_fingerprints(schemes: list[FingerprintScheme]) -> Column:
    """Fingerprint each document once per distinct window size among the benchmark items."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        positions, values = map(
            np.concatenate, zip(*(scheme.select(words) for scheme in schemes))
        )
        sort_idx = np.argsort(positions, kind="stable")
        offsets = np.searchsorted(positions[sort_idx], words.offsets)
        return pa.ListArray.from_arrays(offsets, values[sort_idx])

    return text_udf(fingerprint_batch, "array<long>")("text")


def _match_items(
    text: bytes, items: list[dict], scheme: FingerprintScheme
) -> tuple[list[tuple[int, int]], list[str]]:
    """Return a document's merged spans of matched words and the IDs of the matching items."""
    document = _FingerprintedText(text)
    hit_mask = np.zeros(len(document.words), np.int8)
    item_ids = set()
    for item in items:
        for start, end in _find_shared_runs(
            document, _FingerprintedText(item["text"]), scheme
        ):
            hit_mask[start:end] = 1
            item_ids.add(item["item_id"])
    bounds = np.flatnonzero(np.diff(hit_mask, prepend=0, append=0)).tolist()
    return list(zip(bounds[::2], bounds[1::2])), sorted(item_ids - {None})


class _FingerprintedText:
    """A tokenized text whose fingerprint positions are computed lazily and cached per scheme."""

    def __init__(self, text: bytes):
        self.words = _WORD_BYTES_PATTERN.findall(text.lower())
        self._hashed = _tokenize_words(pa.array([text], pa.binary()))
        self._places: dict[FingerprintScheme, dict[int, list[int]]] = {}

    def places(self, scheme: FingerprintScheme) -> dict[int, list[int]]:
        if scheme not in self._places:
            self._places[scheme] = defaultdict(list)
            for pos, value in zip(
                *(column.tolist() for column in scheme.select(self._hashed))
            ):
                self._places[scheme][value].append(pos)
        return self._places[scheme]


def _find_shared_runs(
    document: _FingerprintedText, item: _FingerprintedText, scheme: FingerprintScheme
) -> Iterator[tuple[int, int]]:
    """Extend each fingerprint match in both directions and yield spans at least one window long."""
    scheme = scheme.for_item(len(item.words))
    doc_positions = document.places(scheme)
    item_positions = item.places(scheme)
    hits = sorted(
        (doc_pos, value)
        for value in item_positions
        for doc_pos in doc_positions.get(value, ())
    )
    match_end_by_shift = {}
    for doc_pos, value in hits:
        for shift in (doc_pos - item_pos for item_pos in item_positions[value]):
            if doc_pos < match_end_by_shift.get(shift, 0):
                continue
            low = max(shift, 0)
            high = min(shift + len(item.words), len(document.words))
            start = end = doc_pos
            while (
                start > low
                and document.words[start - 1] == item.words[start - 1 - shift]
            ):
                start -= 1
            while end < high and document.words[end] == item.words[end - shift]:
                end += 1
            match_end_by_shift[shift] = end
            if end - start >= scheme.window:
                yield start, end
