from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardwatch.llm import substring_dedup
from boardwatch.llm.burrows_wheeler import (
    compute_lcp_array,
    find_repeated_windows,
    sort_suffixes,
)
from boardwatch.llm.substring_dedup import remove_repeats
from boardwatch.llm.texts import sizes_to_offsets
from boardwatch.sources.workspace import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_rows_equal


def expected_removal_masks(texts: list[bytes], min_length: int) -> list[np.ndarray]:
    windows = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    masks = [np.zeros(len(text), bool) for text in texts]
    for mask, text_windows in zip(masks, windows):
        for i, window in enumerate(text_windows):
            if counts[window] > 1:
                mask[i : i + min_length] = True
    return masks


def assert_matches_brute_force(spark, rows, min_length, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, mask in zip(
        rows, texts, expected_removal_masks(texts, min_length)
    ):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        expected.append((doc_id, spans, np.frombuffer(text, np.uint8)[~mask].tobytes()))
    result = save(remove_repeats(documents(spark, rows), min_length, **options))
    assert_rows_equal(result.select("doc_id", "repeated_spans", "kept"), expected)
    assert_extra_columns_preserved(result, replaced=["kept"])


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_is_exact_up_to_limit(values, limit):
    symbols = np.array([*values, 0], np.uint16)
    suffix_array = sort_suffixes(symbols, limit)
    suffixes = [symbols[start : start + limit].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert compute_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        -1,
        *expected,
        -1,
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("a\0é", max_size=40).map(str.encode), min_size=1),
    st.integers(1, 12),
)
def test_repeated_windows_do_not_cross_string_boundaries(texts, min_length):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets([*map(len, texts)])
    masks = [np.zeros(len(text), bool) for text in texts]
    for text_index, start, end in zip(
        *find_repeated_windows(data, offsets, np.ones(len(texts)), min_length)
    ):
        masks[text_index][start:end] = True
    assert all(map(np.array_equal, masks, expected_removal_masks(texts, min_length)))


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 120)
    digits = "".join(map(str, range(1000, 1300)))
    texts = [
        f"{generate_text(2, 100)} {passage}",
        f"{passage}! {generate_text(3, 100)} {replace_words(passage, 100)}",
        *(
            f"{delimiter}{digits[:400]}{delimiter}{digits[600:999]}{delimiter}"
            for delimiter in "XY"
        ),
        f"{generate_text(4, 90)}|{generate_text(4, 90)}",
        "a" * 401,
        "b" * 400,
        "xyz" * 20_000,
        *(f"{accent}{generate_text(5, 90)}" for accent in "éĩ"),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400)


def test_near_duplicates_and_character_runs_do_not_skew_shards(spark, monkeypatch):
    shard_sizes = []
    original_search = substring_dedup._search_shards

    def measure_and_search(segments_df, *args):
        sizes_df = (
            segments_df.selectExpr("route", "length(data) AS size")
            .groupBy("route")
            .sum("size")
        )
        shard_sizes.extend(size for _, size in sizes_df.collect())
        return original_search(segments_df, *args)

    monkeypatch.setattr(substring_dedup, "_search_shards", measure_and_search)
    rows = [
        (n, replace_words(generate_text(1, 70), n % 70, n // 9, word=f"w{n}"))
        for n in range(600)
    ]
    rows += [(1000 + n, f"{n}{'=' * n}{n}") for n in range(400)]
    assert_matches_brute_force(spark, rows, 40, shard_bytes=1000)
    assert max(shard_sizes) <= 4000


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_length=0)
