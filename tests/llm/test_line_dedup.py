import re
import time
from functools import reduce
from itertools import combinations
from operator import or_
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boardwatch.llm import linking
from boardwatch.llm.line_dedup import (
    _filter_similar_pairs,
    block_masks,
    fingerprint_lines,
    remove_similar_lines,
)
from boardwatch.llm.line_sketches import sketch_lines
from boardwatch.sources import workspace
from boardwatch.sources.workspace import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import assert_rows_equal, executed_plan, frame, rows_of


def normalize_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(a: str, b: str) -> int:
    b_chars = np.array(list(b))
    indices = np.arange(len(b) + 1)
    row = indices
    for char in a:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(costs - indices) + indices
    return row[-1]


def is_similar(a: str, b: str) -> bool:
    max_length = max(len(a), len(b))
    return (
        5 * abs(len(a) - len(b)) <= max_length and 5 * edit_distance(a, b) <= max_length
    )


def compute_simhashes(spark, lines: set[str]) -> dict[str, int]:
    lines_df = frame(
        spark,
        "line STRING, words ARRAY<STRING>",
        [(x, [*set(x.split())]) for x in lines],
    )
    fingerprints = {}
    for line, hashes in rows_of(
        lines_df.selectExpr("line", "transform(words, w -> xxhash64(w))")
    ):
        bit_counts = (np.array(hashes)[:, None] >> np.arange(64) & 1).sum(axis=0)
        fingerprints[line] = sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes)
        )
    return fingerprints


@pytest.mark.parametrize("copies", [1, 3])
def test_fingerprints_match_reference_simhash(spark, copies):
    lines = {
        " ".join(f"w{n}" for n in range(n_words))
        for n_words in (1, 2, 3, 128, 254, 255, 256, 70_000)
    }
    result = fingerprint_lines(
        frame(
            spark, "key STRING, line STRING", [(x, x.upper()) for x in lines] * copies
        )
    )
    actual = {line: value % 2**64 for line, _, value in rows_of(result)}
    assert actual == compute_simhashes(spark, lines)


@pytest.mark.parametrize("n_lines", [0, 10**6, 10**9, 10**11])
def test_block_masks_tolerate_three_bit_flips(n_lines):
    masks = block_masks(n_lines, 3)
    assert min((mask % 2**64).bit_count() for mask in masks) >= n_lines.bit_length() - 8
    for bits in combinations([1 << bit for bit in (*range(12), *range(58, 64))], 3):
        assert any(not mask & reduce(or_, bits) for mask in masks)


def test_similarity_filter_matches_reference_edit_distance(spark):
    rng = np.random.default_rng(0)
    lines = [
        " ".join(rng.choice(["a", "ab", "é日"], rng.integers(1, 9))) for _ in range(80)
    ]
    pairs = [(a, b, a, b) for a, b in combinations(lines, 2)]
    schema = "class_a STRING, class_b STRING, text_a STRING, text_b STRING"
    expected = [(a, b) for a, b, *_ in pairs if is_similar(a, b)]
    assert_rows_equal(
        _filter_similar_pairs(frame(spark, schema, pairs).repartition(2), 0.8), expected
    )


def test_pruning_keeps_similar_pairs_near_threshold(spark):
    rng, pairs = np.random.default_rng(0), []
    for seed in range(120):
        line = generate_text(seed, 10 + seed // 2)
        edit_length = int(len(line) * rng.uniform(0.15, 0.3))
        start = (len(line) - edit_length) * (seed % 3) // 2
        replacement = [
            "",
            "z" * edit_length,
            generate_text(500 + seed, 99)[:edit_length],
            "z" * (edit_length // 2),
        ][seed % 4]
        edited_line = normalize_line(
            line[:start] + replacement + line[start + edit_length :]
        )
        pairs += [(line, edited_line) * 2, (edited_line, line) * 2]
    schema = "class_a STRING, class_b STRING, text_a STRING, text_b STRING"
    expected = [(a, b) for a, b, *_ in pairs if is_similar(a, b)]
    assert 50 < len(expected) < len(pairs) - 50
    assert_rows_equal(
        _filter_similar_pairs(frame(spark, schema, pairs).repartition(2), 0.8), expected
    )


def test_rejects_pair_with_common_prefix_faster_than_builtin_levenshtein(spark):
    def time_query(similar_df) -> float:
        start_time = time.monotonic()
        assert_rows_equal(similar_df, [])
        return time.monotonic() - start_time

    texts = (
        f"{word} {generate_text(0, 1200)} {generate_text(n + 1, 2800)}"
        for n, word in enumerate("xy")
    )
    schema = "class_a INT, class_b INT, text_a STRING, text_b STRING"
    pair_df = frame(spark, schema, [(1, 2, *texts)]).repartition(1)
    filter_seconds = min(
        time_query(_filter_similar_pairs(pair_df, 0.8)) for _ in range(2)
    )
    assert filter_seconds < time_query(
        pair_df.where("levenshtein(text_a, text_b, 4800) >= 0")
    )


def test_full_edit_distance_is_faster_than_builtin_levenshtein(spark):
    def time_query(similar_df) -> float:
        start_time = time.monotonic()
        assert_rows_equal(similar_df.select("class_a", "class_b"), [(1, 2)])
        return time.monotonic() - start_time

    line = generate_text(0, 5000).replace(" ", "")
    with_typos = "".join("z" if i % 6 == 0 else char for i, char in enumerate(line))
    schema = "class_a INT, class_b INT, text_a STRING, text_b STRING"
    pair_df = frame(spark, schema, [(1, 2, line, with_typos)]).repartition(1)
    filter_seconds = min(
        time_query(_filter_similar_pairs(pair_df, 0.8)) for _ in range(3)
    )
    assert filter_seconds < time_query(
        pair_df.where(f"levenshtein(text_a, text_b, {len(line) // 5}) >= 0")
    )


def test_surrogate_pair_counts_as_one_edit(spark):
    line, non_bmp = "abcdefghij", "\U00020000"
    variants = [
        f"{non_bmp}bcdefghi{non_bmp}",
        f"{non_bmp}bcd{non_bmp}fghi{non_bmp}",
        "日bcdefghi日",
    ]
    schema = "class_a INT, class_b INT, text_a STRING, text_b STRING"
    pairs_df = frame(
        spark, schema, [(n, n, line, variant) for n, variant in enumerate(variants)]
    )
    assert_rows_equal(
        _filter_similar_pairs(pairs_df.repartition(1), 0.8), [(0, 0), (2, 2)]
    )


def test_candidate_pairs_are_unique_across_buckets(spark, monkeypatch):
    candidates = []
    original_open_pairs = linking._open_pairs

    def record_candidates(members_df, may_match):
        join_condition = F.expr("a.bucket = b.bucket AND a.class < b.class")
        pairs_df = members_df.alias("a").join(
            members_df.alias("b"), join_condition & may_match
        )
        candidates.extend(
            rows_of(pairs_df.selectExpr("a.node AS a", "b.node AS b", "a.size"))
        )
        return original_open_pairs(members_df, may_match)

    monkeypatch.setattr(linking, "_open_pairs", record_candidates)
    rows = [(n, f"{generate_text(0, 40)} {generate_text(n, 20)}") for n in range(1, 13)]
    result = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(result.select("doc_id", "text"), rows)
    assert len(candidates) == len(set(candidates)) > 60


def test_keeps_first_line_of_each_connected_component(spark):
    template = generate_text(1, 70)
    footer = "All rights, reserved."
    texts = [
        f"{generate_text(100 + n, 12)}\n{replace_words(template, n % 70, word=f'w{n}')}\n"
        for n in range(150)
    ]
    texts += [
        f"{footer}\n---\n\n{generate_text(300 + n, 5)}\nall RIGHTS reserved\r\n---"
        for n in range(9)
    ]
    texts += [
        generate_text(2, 40),
        " ".join(reversed(generate_text(2, 40).split())),
        footer,
    ]
    texts += [
        generate_text(3, 300),
        replace_words(generate_text(3, 300), 3, 290, word=""),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, f"{footer}\nlast")]
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for i, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(
                normalize_line(line), (len(first_seen), doc_id, text, i)
            )
    components = brute_force_components(first_seen.keys() - {""}, is_similar)
    assert max(map(len, components.values())) > 50
    representatives = {
        min(first_seen[line] for line in component)[1:]
        for component in components.values()
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        removed_indices = [
            i
            for i, x in enumerate(lines)
            if normalize_line(x) and (doc_id, text, i) not in representatives
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append((doc_id, text and deduped_text, removed_indices))
    result = remove_similar_lines(documents(spark, rows))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", executed_plan(result))
    result = save(result)
    assert_rows_equal(result.select("doc_id", "text", "removed_lines"), expected)
    assert_extra_columns_preserved(result)


def test_detects_near_duplicate_lines_of_varying_length(spark):
    pairs = []
    for seed, n_words in enumerate([1, 2, 3, 5, 6, 10, 13, 20, 33, 50, 133] * 4):
        line_a, line_b, line_c = (
            generate_text(3 * seed + n, n_words) for n in range(3)
        )
        with_typos = "".join(
            "z" if i % 16 == 3 else char for i, char in enumerate(line_b)
        )
        pairs += [(line_a, replace_words(line_a, seed % n_words)), (line_b, with_typos)]
        pairs += [(line_c, line_c[len(line_c) // 6 :].strip())]
    lines = list(dict.fromkeys(line for pair in pairs for line in pair))
    components = brute_force_components(
        range(len(lines)), lambda a, b: is_similar(lines[a], lines[b])
    )
    expected = [
        (n, [] if n == min(component) else [0]) for n, component in components.items()
    ]
    assert sum(len(removed) for _, removed in expected) > 100
    result = remove_similar_lines(documents(spark, list(enumerate(lines))))
    assert_rows_equal(result.select("doc_id", "removed_lines"), expected)


def test_sketches_are_not_materialized_per_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "new_folder", lambda *_: f"{tmp_path}/{uuid4().hex}")
    lines = [generate_text(seed, 20) for seed in range(50)]
    rows = list(enumerate(lines + [replace_words(line, 7) for line in lines]))
    result = remove_similar_lines(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "removed_lines"),
        [(n, [0] * (n >= 50)) for n, _ in rows],
    )
    file_metadata = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    sketch_count = sum(
        meta.num_rows for meta in file_metadata if "plane0" in meta.schema.names
    )
    assert len(rows) <= sketch_count <= 2 * len(rows)


def test_sketch_matches_reference_ngram_minhash(spark):
    line, ngram_size = generate_text(1, 40)[:150], 5
    padded = line.center(len(line) + 2 * (ngram_size - 1))
    ngrams = [(padded[i : i + ngram_size],) for i in range(len(line) + ngram_size - 1)]
    ngram_hashes = frame(spark, "gram STRING", ngrams).selectExpr(
        "xxhash64(encode(gram, 'UTF-32'))"
    )
    ngram_hashes = [value % 2**64 >> 33 for (value,) in rows_of(ngram_hashes)]
    multipliers = [pow(48271, n + 2, 2**31 - 1) | 1 for n in range(64)]
    minhashes = [
        (n, min(value * m % 2**31 for value in ngram_hashes))
        for n, m in enumerate(multipliers)
    ]
    (sketch,) = sketch_lines(
        frame(spark, "node BIGINT, text STRING", [(1, line)]), 0.8
    ).collect()
    stored_hashes = [
        (
            n,
            sketch[f"hash{n}"] << 4
            | sum((sketch[f"plane{b}"] >> n & 1) << b for b in range(4)),
        )
        for n in range(64)
    ]
    expected_df = frame(spark, "n INT, least BIGINT", minhashes).selectExpr(
        "n", "xxhash64(least) & 65535"
    )
    assert_rows_equal(expected_df, stored_hashes)


def test_sketch_codegen_stays_within_jit_method_size_limit(spark, capsys):
    lines_df = (
        spark.range(1)
        .selectExpr("id AS node", "string(id) AS text")
        .repartition("node")
    )
    with workspace.configured(spark, "spark.sql.adaptive.enabled", "false"):
        sketch_lines(lines_df, 0.8).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert max(map(int, method_sizes)) <= 8000


def test_empty_input(spark):
    assert_rows_equal(remove_similar_lines(documents(spark, [])), [])
