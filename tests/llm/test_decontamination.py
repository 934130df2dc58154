import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardwatch.llm.decontamination import (
    count_words,
    drop_contaminated,
    flag_contamination,
)
from boardwatch.llm.hashing import sliding_argmin
from boardwatch.llm.jobs import report_contamination
from boardwatch.llm.tables import read_corpus_table
from boardwatch.sources.workspace import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, executed_plan, frame, rows_of

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=values.__getitem__) for start in starts
    ]
    assert (
        sliding_argmin(np.array(values, np.uint64) << np.uint64(40), width).tolist()
        == expected
    )


def test_counts_words_without_regex(spark):
    texts = ["a", "b", "", None, "c d", "?", "É_B9 \x7f@[`{", "x" * 300_000, " y", ""]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    word_counts = documents(spark, rows).select("doc_id", count_words())
    assert "regexp" not in executed_plan(word_counts)
    assert_rows_equal(
        word_counts, [(doc_id, len(tokenize_words(text))) for doc_id, text in rows]
    )


def test_detects_all_shared_ngrams(spark):
    rng = random.Random(0)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices("xy", k=num_words))

    items = [
        (10, generate_text(1, 30)),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (None, generate_text(904, 11)),
    ]
    items += [
        (3, "One"),
        (4, None),
        (5, "?!"),
        (6, generate_text(2, 8)),
        (7, "z " * 15),
        (8, "É b"),
    ]
    items += [(20 + n, generate_repetitive_text(14)) for n in range(10)]
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        f"{generate_text(3, 5)} {generate_text(1, 30).replace(' ', ',\n')}!",
    ]
    texts += [
        f"x{generate_text(2, 8)}",
        f"x {generate_text(2, 8)} x",
        "Z " * 500,
        "z " * 9,
        "é b",
        "É_B",
    ]
    rows = [
        *enumerate(texts + [generate_repetitive_text(n) for n in range(80)]),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_contamination(rows, items)
    result = save(
        flag_contamination(documents(spark, rows), frame(spark, ITEM_SCHEMA, items))
    )
    assert_rows_equal(
        result.select("doc_id", "n_hit", "item_ids"),
        [(doc_id, *hits) for doc_id, _, *hits in expected],
    )
    assert_extra_columns_preserved(result)
    clean_docs = drop_contaminated(
        documents(spark, rows), frame(spark, ITEM_SCHEMA, items)
    )
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [row for row, stats in zip(rows, expected) if not stats[2]],
    )


def test_contamination_report_on_sample_data(spark, sample_data):
    tables = (
        rows_of(read_corpus_table(spark, sample_data, name))
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, ids in brute_force_contamination(*tables)
    ]
    assert_rows_equal(report_contamination(spark, sample_data), expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = flag_contamination(
        documents(spark, rows), frame(spark, ITEM_SCHEMA, items)
    )
    assert_rows_equal(
        result.select("doc_id", "n_hit"), [(doc_id, 0) for doc_id, _ in rows]
    )
