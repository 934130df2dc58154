"""Jobs that run the corpus operators on the tables in `data_dir` with production settings.

Each job reports on every row of its input table. It returns digests instead of texts and token ids,
so that runs can be compared cheaply; call the operator directly for the full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm.decontamination import count_words, flag_contamination
from boardwatch.llm.html_extraction import extract_main_text, fit_token_weights
from boardwatch.llm.line_dedup import remove_similar_lines
from boardwatch.llm.near_dedup import near_duplicate_classes
from boardwatch.llm.packing import tokenize_and_chunk, pack_pieces
from boardwatch.llm.quality_classifier import fit_quality_model, score_quality
from boardwatch.llm.quality_rules import evaluate_quality_rules, add_text_statistics
from boardwatch.llm.secret_scan import DETECTORS, scan_secrets
from boardwatch.llm.substring_dedup import remove_repeats
from boardwatch.llm.tables import read_corpus_table
from boardwatch.llm.token_store import read_token_store, write_token_store
from boardwatch.sources.workspace import new_folder

MIN_QUALITY = 0.7
SEQUENCE_TOKENS = 4096


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set, whose labels are used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model trained without the held-out labels."""
    return score_quality(
        documents, fit_quality_model(documents, labels.where(~held_out()))
    )


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    tokenizer_path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(
        documents, tokenizer_path, end_id=1, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report per-document statistics."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(documents, min_length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality `score` and whether it meets `MIN_QUALITY`."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    return with_quality_score(documents, labels).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    statistics = add_text_statistics(
        documents.select("doc_id", "text", "lang", "source")
    ).drop("text")
    return evaluate_quality_rules(statistics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a compressed token store, read it back and report on each document."""
    output = output or new_folder(spark, "tokens")
    tokenizer_path = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        output,
        tokenizer_path,
        end_id=2,
    )
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(documents).select("doc_id", "class_id")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest for its plaintext secrets."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    def count_secrets(secrets: Column, kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: F.size(secret.layers) == 0)
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(plaintext_secrets, detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        "fully_decoded",
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast("long")
    documents = read_corpus_table(spark, data_dir, "documents")
    deduped = remove_similar_lines(
        documents.select("doc_id", "text", n_lines.alias("n_lines"))
    )
    n_removed = F.size("removed_lines").cast("long")
    return deduped.select(
        "doc_id", "n_lines", n_removed.alias("n_removed_lines"), "text"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and with which items."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "n_words", count_words()
    )
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to say where {name} is"
        )
    return os.path.join(tokenizer_dir, name)
