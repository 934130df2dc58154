import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardwatch.llm import tokenizing
from boardwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from boardwatch.llm.tokenizing import SLICE_BYTES, Encoder
from boardwatch.sources.workspace import save
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_rows_equal, rows_of


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 30))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(
        [lengths.count(length) for length in range(31)], capacity
    )
    subset_sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_uses_fewer_sequences_than_best_fit():
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == 2
    )


def test_plan_stays_compact_for_billions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) // length for length in range(1, 513)}
    plan = list(plan_sequences(histogram, 512))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram) and len(plan) < 2000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(repeats for _, repeats in plan) < 1.001 * total_tokens / 512
    with pytest.raises(ValueError):
        list(plan_sequences({513: 1}, 512))


def test_packs_every_token_exactly_once(spark):
    path = tokenizer_path("word_bpe_49k.json")
    capacity = 64
    tokenizer = Tokenizer.from_file(path)
    texts = [
        "a " * 63,
        "a " * 64,
        *["a b c"] * 200,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for chunk_index, chunk in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * capacity,
                    len(chunk),
                    chunk.tobytes(),
                )
            )
    chunks_df = save(tokenize_and_chunk(documents(spark, rows), path, 1, capacity))
    packed_df = save(pack_pieces(chunks_df, capacity))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_rows_equal(
        pack_pieces(chunks_df.repartition(7), capacity), rows_of(packed_df)
    )
    sequences = defaultdict(list)
    for *_, length, ids, sequence_id, offset in rows_of(packed_df):
        sequences[sequence_id].append((offset, length, ids))
    expected_sequences = []
    for sequence_id, chunks in sequences.items():
        offsets, lengths, ids = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        expected_sequences.append((sequence_id, b"".join(ids)))
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected_sequences
    )
    assert len(sequences) <= sum(row[3] for row in expected) // capacity + 2


def test_preserves_extra_columns(spark):
    chunks_df = documents(
        spark, [(3, 9), (3, 9), (1, None)], "length BIGINT, OFFSET INT"
    )
    packed_df = save(
        pack_pieces(chunks_df.selectExpr("*", "map(1, 2) AS size", "0 AS rank"), 4)
    )
    assert_rows_equal(packed_df.select("length", "offset"), [(3, 0), (3, 0), (1, 3)])
    assert_extra_columns_preserved(packed_df)


def test_arrow_batches_stay_within_byte_limit(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(6000, numPartitions=1).selectExpr(
        "rpad(string(id), 4000) AS text"
    )
    packed_df = pack_pieces(
        texts_df.select(F.lit(1).alias("length"), batch_bytes("text").alias("n")), 8
    )
    row_count, max_batch_bytes = packed_df.selectExpr("count(*)", "max(n)").first()
    assert row_count == 6000 and max_batch_bytes <= SLICE_BYTES


def test_tokenization_peak_memory_is_proportional_to_output_size():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    text = "the and " * 500
    encoder = Encoder(tokenizer.to_str())
    texts = pa.array([text.encode()] * 2000)
    encoder.encode(texts[:1], 1)
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert np.array_equal(ids, np.tile(expected, 2000))
    assert np.array_equal(offsets, len(expected) * np.arange(2001))
    assert peak_bytes < 3 * ids.nbytes


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "_BYTES_PER_BLOCK", 1000)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoder = Encoder(tokenizer.to_str())
    for seed in range(30):
        texts = [
            generate_text(seed, 100),
            "",
            generate_text(seed // 2, 300),
            generate_text(0, 20),
        ]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), 1)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), tokenizer_path("word_bpe_49k.json"), 1, 64
    )
    assert_rows_equal(pack_pieces(chunks_df, 64), [])
