from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm import linking
from boardwatch.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from boardwatch.llm.hashing import splitmix64
from boardwatch.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from boardwatch.sources.workspace import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_rows_equal


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def assert_matches_all_pairs(spark, rows):
    bags = [count_shingles(text) for _, text in rows]
    components = brute_force_components(
        range(len(rows)), lambda a, b: jaccard_similarity(bags[a], bags[b]) >= 0.8
    )
    expected = [
        (
            rows[n][0],
            min({rows[m][0] for m in component} - {None}, default=None),
            len(component),
        )
        for n, component in components.items()
    ]
    assert_rows_equal(near_duplicate_classes(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([1, 1, 1, 1], [1, 2, 1, 1]),
        ([1000, 5, 70], [900, 500, 1]),
        ([10**6], [10**5]),
    ],
)
def test_signatures_give_unbiased_weighted_jaccard_estimate(first, second):
    trials, size = 150, len(first)
    shingles = np.sort(
        splitmix64(np.arange(trials * size, dtype=np.uint64)).reshape(trials, size)
    )
    offsets = np.arange(2 * trials + 1) * size
    bags = ShingleBags(
        np.tile(shingles, 2).ravel(), np.tile(first + second, trials), offsets
    )
    signatures = compute_signatures(bags, 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    exact = weighted_jaccard(bags, 0, 1)
    assert exact == sum(map(min, first, second)) / sum(map(max, first, second))
    assert estimates.mean() == pytest.approx(exact, abs=0.012)
    assert estimates.var() == pytest.approx(exact * (1 - exact) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [generate_text(1, 300).encode(), b"", b"a " * 500, generate_text(2, 7).encode()]
    )
    unbatched = [
        compute_signatures(build_shingle_bags(texts[n : n + 1], 5), 64)[0]
        for n in range(len(texts))
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(texts, 5), 64), unbatched
    )


def test_duplicate_classes_match_brute_force_with_skewed_buckets(spark):
    base = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain_base = generate_text(3, 200)
    texts = [
        replace_words(base, *range(n % 30, 150, 150 // (1 + n % 5)), word=f"w{n}")
        for n in range(150)
    ]
    texts += [f"{passage} {generate_text(100 + n // 2, 5 + n)}" for n in range(80)]
    texts += [replace_words(chain_base, *range(0, 20 * n, 10)) for n in range(10)]
    texts += [base] * 30 + [(generate_text(4, 10) + " ") * n for n in (10, 11, 30)]
    texts += [
        generate_text(5, 104),
        generate_text(5, 84).upper(),
        generate_text(6, 104),
        generate_text(6, 83),
    ]
    assert_matches_all_pairs(spark, [*enumerate(texts), *EDGE_CASE_ROWS])


def test_avoids_all_pairs_verification_for_documents_just_below_threshold(
    spark, monkeypatch
):
    pair_counts = []
    original_open_pairs = linking._open_pairs

    def count_open_pairs(*args):
        pair_counts.append(original_open_pairs(*args).count())
        return original_open_pairs(*args)

    monkeypatch.setattr(linking, "_open_pairs", count_open_pairs)
    edit_positions = np.random.default_rng(0).integers(5, 295, (300, 5))
    rows = [
        (n, replace_words(generate_text(1, 300), *positions, word=f"w{n}"))
        for n, positions in enumerate(edit_positions)
    ]
    assert_matches_all_pairs(spark, rows)
    assert pair_counts[0] < 3 * len(rows)


def test_keeps_one_row_per_duplicate_class(spark):
    rows = [
        (2, generate_text(1, 200)),
        (1, replace_words(generate_text(1, 200), 50)),
        (None, generate_text(1, 200)),
        *EDGE_CASE_ROWS,
    ]
    result = save(drop_near_duplicates(documents(spark, rows)))
    expected_edge_cases = {
        (n, text) for n, text in EDGE_CASE_ROWS if n == 900 or (text or "").strip()
    }
    assert_rows_equal(result.select("doc_id", "text"), [rows[1], *expected_edge_cases])
    assert_extra_columns_preserved(result)


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(documents(spark, [])), [])
