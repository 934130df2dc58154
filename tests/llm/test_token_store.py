import sys
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from boardwatch.llm.grammar import compress
from boardwatch.llm.token_store import read_token_store, write_token_store
from boardwatch.llm.tokenizing import Encoder
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, tokenizer_path
from tests.support import assert_rows_equal, rows_of
from tests.support import settings as spark_settings

FRAGMENTS = [*" \n\t\r.,'sAé1Σ\xa0́　\x1c", "  ", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "prefix space"]
)
def tokenizer_and_encoder(request):
    if request.param == "prefix space":
        tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 2
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def assert_matches_full_text_encoding(tokenizer, encoder, texts: list[bytes]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()), 2)
    expected = (
        tokenizer.encode(x.decode(errors="replace"), add_special_tokens=False)
        for x in texts
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*x.ids, 2] for x in expected
    ]


def test_encoder_matches_tokenizer_on_unicode_whitespace_and_invalid_utf8(
    tokenizer_and_encoder,
):
    special_chars = [
        *filter(str.isspace, map(chr, range(sys.maxunicode))),
        *"\u180e\u200b\ufeff«’。ж🚀",
    ]
    texts = [
        f"é {x} {x}{x}  {x}\n{x}\nя{x} \n {x}a {x}".encode() for x in special_chars
    ]
    assert_matches_full_text_encoding(*tokenizer_and_encoder, texts)
    # Synthetic invalid UTF-8 byte sequences.
    invalid_utf8 = [
        b"one \xff two\xc3 \xa9three \xe2\x80",
        b"\x80 four \xf0\x9f\x9a five  \xc2",
    ]
    assert_matches_full_text_encoding(*tokenizer_and_encoder, invalid_utf8)


def test_encoder_deduplicates_and_batches_words_before_tokenizing():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoder = Encoder(tokenizer.to_str())
    words = [f" é{n}ñ" for n in range(40)]
    encoder.encode(pa.array([b""]), 2)
    encoder._tokenizer = Mock(wraps=tokenizer)
    for separator in words:
        assert_matches_full_text_encoding(
            tokenizer, encoder, [separator.join(words).encode()]
        )
    tokenizer_inputs = [
        text
        for call in encoder._tokenizer.method_calls
        for text in np.ravel(call.args[0])
    ]
    assert tokenizer_inputs == ["".join(words)]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), min_size=1),
    st.integers(1, 300),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats + pattern[::-1], np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    grammar = compress(ids)
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert np.array_equal(grammar.expand(start, end), ids[start:end])


def test_compresses_repeats_into_nested_rules():
    passage = np.random.default_rng(0).integers(50_000, size=3000, dtype=np.uint32)
    ids = np.concatenate([np.tile(passage[:500], 100), passage])
    grammar = compress(ids)
    assert len(grammar.sequence) + 4 * len(grammar.rules) < len(ids) / 7
    assert grammar.lengths.max() >= 100
    assert np.array_equal(grammar.expand(52_000, 52_100), ids[52_000:52_100])


def test_token_store_round_trips_documents_in_order(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*((n, generate_text(n % 7, 20 * n)) for n in range(40)), *EDGE_CASE_ROWS]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, rows), str(tmp_path), path, end_id=2, shard_bytes=8000
        )
    stored_rows = sorted(
        rows_of(read_token_store(spark, tmp_path)), key=lambda row: row[1]
    )
    expected = [(n, [*tokenizer.encode(text or "").ids, 2]) for n, text in rows]
    actual = [(n, np.frombuffer(ids, "<u4").tolist()) for n, *_, ids in stored_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids, starts, lengths, _ = zip(*stored_rows)
    assert doc_ids == (*sorted(doc_ids[:-2]), None, None)
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    requested_ids = [3, 4, 39, 904, 5000]
    assert_rows_equal(
        read_token_store(spark, tmp_path, requested_ids),
        [r for r in stored_rows if r[0] in requested_ids],
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(spark, rows), str(tmp_path), path, end_id=2)


def test_empty_input(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_path("byte_bpe_50k.json"), 2
    )
    assert_rows_equal(read_token_store(spark, tmp_path), [])
