"""Check job reports on the sample tables against reference implementations run on whole texts."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from boardwatch import cli
from boardwatch.llm import jobs
from boardwatch.llm.tables import read_corpus_table
from tests.llm.support import tokenizer_path
from tests.llm.test_quality_rules import compute_text_stats
from tests.llm.test_substring_dedup import expected_removal_masks
from tests.support import assert_rows_equal, rows_of


@pytest.fixture(scope="module")
def texts(spark, sample_data) -> dict[int, str]:
    documents = read_corpus_table(spark, sample_data, "documents")
    return dict(sorted(rows_of(documents.select("doc_id", "text"))))


def token_ids(
    texts: dict[int, str], tokenizer_name: str, end_id: int
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def test_remove_repeated_substrings(spark, sample_data, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text, mask in zip(
        texts, encoded_texts, expected_removal_masks(encoded_texts, 400)
    ):
        num_spans = np.diff(mask, prepend=False, append=False).sum() // 2
        retained_bytes = np.frombuffer(text, np.uint8)[~mask]
        expected.append(
            (
                doc_id,
                len(text),
                int(mask.sum()),
                int(num_spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(jobs.remove_repeated_substrings(spark, sample_data), expected)


def test_quality_rules_agree_with_labels(spark, sample_data, texts):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in rows_of(
            read_corpus_table(spark, sample_data, "labels")
        )
    }
    passed_by_label = {0: [], 1: []}
    for doc_id, *counts, base_failed, passed, _ in rows_of(
        jobs.apply_quality_rules(spark, sample_data)
    ):
        num_words, num_chars, num_symbols, _, num_duplicates, num_repeats, _ = (
            compute_text_stats(texts[doc_id])
        )
        assert counts == [
            num_words,
            num_chars,
            num_symbols,
            num_duplicates,
            num_repeats,
        ]
        assert base_failed == (num_words < 20 or 100 * num_repeats > 30 * num_words)
        if doc_id in labels and not base_failed:
            passed_by_label[labels[doc_id]].append(passed)
    assert np.mean(passed_by_label[0]) < 0.1 and np.mean(passed_by_label[1]) > 0.99


def test_store_token_ids_via_cli(spark, sample_data, texts, tmp_path):
    ids = token_ids(texts, "byte_bpe_50k.json", end_id=2)
    offsets = accumulate(map(len, ids), initial=0)
    cli.main(["store_token_ids", sample_data, "--save", f"{tmp_path}/report"], [jobs])
    expected = zip(texts, offsets, map(len, ids), map(crc32, ids))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_packing_uses_minimum_number_of_sequences(spark, sample_data, texts):
    expected = [
        (doc_id, chunk_index, 4096 * chunk_index, len(chunk), crc32(chunk))
        for doc_id, ids in zip(texts, token_ids(texts, "word_bpe_49k.json", end_id=1))
        for chunk_index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096)))
    ]
    packed = jobs.pack_documents(spark, sample_data)
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert packed.selectExpr(
        "count(DISTINCT sequence_id) = ceil(sum(length) / 4096)"
    ).first()[0]


def test_rejects_table_with_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="doc_id"):
        jobs.report_secrets(spark, str(tmp_path))
