"""Score documents with attention-based multiple-instance learning.

Each document is a bag of passages with a single bag-level label. Passages are encoded independently
and pooled with gated attention, and the pooled embedding is scored. See Ilse, Tomczak and Welling,
"Attention-based deep multiple instance learning" (ICML 2018).

The network is trained on a bounded sample of the labelled documents. Scoring covers every passage
of every document and runs within each partition, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.hashing import Words, splitmix64, span_hashes, split_words
from boardwatch.llm.texts import (
    binary_array,
    sizes_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    text_udf,
    utf8,
)
from boardwatch.sources.workspace import save

PASSAGE_WORDS = 128
_WORD_BUCKETS = 256
_LENGTH_BUCKETS = 16
_REPEAT_LENGTHS = (1, 3, 8)
N_FEATURES = 256 + _WORD_BUCKETS + _LENGTH_BUCKETS + len(_REPEAT_LENGTHS) + 1

_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class PassageBags(NamedTuple):
    """One feature row per passage. Bag i spans rows `offsets[i]` to `offsets[i + 1]`."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        sizes = np.diff(self.offsets)[indices]
        return PassageBags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )


class Activations(NamedTuple):
    """Forward-pass outputs. `pooled` and `score` are per bag; the others are per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionModel(NamedTuple):
    """The weights of the passage encoder, the gated attention and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, bags: PassageBags) -> Activations:
        bag_starts = bags.offsets[:-1]
        bag_indices = parent_indices(bags.offsets)
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        attention = np.exp(
            logits - np.maximum.reduceat(logits, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradient(self, bags: PassageBags, labels: np.ndarray) -> AttentionModel:
        """Return the gradients of the mean cross-entropy loss as an `AttentionModel`."""
        encoded, content, gate, attention, pooled, score = self.forward(bags)
        bag_indices = parent_indices(bags.offsets)
        d_score = (score - labels) / len(labels)
        d_pooled = np.outer(d_score, self.output)[bag_indices]
        d_logits = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
        d_gated = np.outer(d_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = attention[:, None] * d_pooled
        d_encoded += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded *= 1 - encoded**2
        return AttentionModel(
            encoder=bags.features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=(content * gate).T @ d_logits,
            output=pooled.T @ d_score,
            output_bias=d_score.sum(keepdims=True),
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 5_000,
    max_passages: int = 50_000,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model that predicts the binary `label_col` of `labels` from document text alone.

    `labels` is keyed by `doc_id`. Training uses a deterministic pseudo-random sample of at most
    `max_documents` whole documents, with at most `max_passages` passages in total. Null ids and
    labels are ignored, and multiple labels for one id are averaged. With no training examples, the
    model scores every text 0.5.
    """
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("target"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)))
        .limit(max_documents)
    )
    encoded = save(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "target",
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
            text_udf(_pack_features, "binary")(utf8()).alias("features"),
        )
        .withColumn("passages", F.length("features") / (2 * N_FEATURES))
    )
    within_budget = (
        encoded.groupBy("draw")
        .agg(F.sum("passages").alias("passages"))
        .where(F.col("passages") <= max_passages)
        .orderBy("draw")
        .limit(max_documents)
        .select("draw", F.sum("passages").over(Window.orderBy("draw")).alias("so_far"))
        .where(F.col("so_far") <= max_passages)
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        data, offsets = flatten(sample["features"].combine_chunks())
        bags = PassageBags(
            data.view(np.float16).reshape(-1, N_FEATURES), offsets // (2 * N_FEATURES)
        )
        model = train(bags, sample["target"].to_numpy(), seed)
        return pa.table(
            {"layer": model._fields, "weights": [layer.ravel() for layer in model]}
        )

    # Train on the bounded sample in a single task so only the weights are collected to the driver.
    sample = encoded.join(F.broadcast(within_budget), "draw", "left_semi").groupBy()
    layers = sample.applyInArrow(fit, "layer string, weights array<double>").collect()
    model = init_model(seed)
    for name, weights in layers:
        getattr(model, name).flat = weights
    return model


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `attention` (the weight of each passage).

    A null or empty text is scored as a single empty passage. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = encode_passages(texts)
        activations = model.forward(bags)
        attention = pa.ListArray.from_arrays(
            bags.offsets, activations.attention.astype(np.float32)
        )
        # Round off floating-point noise that depends on how the matrix multiplication was blocked.
        columns = [activations.score.round(9), attention]
        return pa.StructArray.from_arrays(columns, ["score", "attention"])

    prediction = text_udf(score_batch, "score double, attention array<float>")(utf8())
    return (
        documents.withColumn("score", prediction)
        .withColumn("attention", F.col("score.attention"))
        .withColumn("score", F.col("score.score"))
    )


def encode_passages(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and extract features.

    Features are the square roots of the relative frequencies of bytes, hashed words, word lengths
    and n-grams seen earlier in the text, plus the log-scaled inverse passage length.
    """
    data, offsets = flatten(texts)
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bag_offsets = sizes_to_offsets(n_passages)
    bag_indices = parent_indices(bag_offsets)
    positions = np.arange(len(bag_indices)) - bag_offsets[bag_indices]
    first_word = (
        words.offsets[bag_indices]
        + positions * n_words[bag_indices] // n_passages[bag_indices]
    )
    first_byte = np.where(
        positions == 0, offsets[bag_indices], np.append(words.starts, 0)[first_word]
    )
    word_bounds = np.append(first_word, len(words.hashes))
    length_buckets = np.minimum(words.ends - words.starts, _LENGTH_BUCKETS) - 1
    features = [
        _sqrt_frequencies(data, np.append(first_byte, len(data)), 256),
        _sqrt_frequencies(
            (words.hashes % _WORD_BUCKETS).view(np.int64), word_bounds, _WORD_BUCKETS
        ),
        _sqrt_frequencies(length_buckets, word_bounds, _LENGTH_BUCKETS),
        *(
            _sqrt_frequencies(_flag_repeated_ngrams(words, n), word_bounds, 2)[:, 1:]
            for n in _REPEAT_LENGTHS
        ),
        np.log((PASSAGE_WORDS + 1) / (np.diff(word_bounds)[:, None] + 1)) / 2,
    ]
    return PassageBags(np.hstack(features), bag_offsets)


def init_model(
    seed: int = 0, hidden_dim: int = 32, attention_dim: int = 16
) -> AttentionModel:
    """Initialize the encoder and attention weights randomly and the output layer to zero."""
    normal = np.random.default_rng(seed).normal
    return AttentionModel(
        encoder=normal(0, 0.1, (N_FEATURES, hidden_dim)),
        encoder_bias=np.zeros(hidden_dim),
        content=normal(0, hidden_dim**-0.5, (hidden_dim, attention_dim)),
        gate=normal(0, hidden_dim**-0.5, (hidden_dim, attention_dim)),
        attention=normal(0, attention_dim**-0.5, attention_dim),
        output=np.zeros(hidden_dim),
        output_bias=np.zeros(1),
    )


def train(
    bags: PassageBags, labels: np.ndarray, seed: int = 0, steps: int = 600
) -> AttentionModel:
    """Train all layers with Adam on random mini-batches of bags, with linear learning rate decay."""
    model = init_model(seed)
    rng = np.random.default_rng(seed)
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
        grads = model.gradient(bags.take(batch), labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _pack_features(texts: pa.Array) -> pa.Array:
    bags = encode_passages(texts)
    return binary_array(
        bags.features.astype(np.float16).ravel(), bags.offsets * N_FEATURES
    )


def _sqrt_frequencies(
    values: np.ndarray, bounds: np.ndarray, n_buckets: int
) -> np.ndarray:
    flat_indices = parent_indices(bounds) * n_buckets + values
    counts = np.bincount(flat_indices, minlength=(len(bounds) - 1) * n_buckets).reshape(
        -1, n_buckets
    )
    return np.sqrt(counts / np.maximum(np.diff(bounds), 1)[:, None])


def _flag_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Flag each word that ends an n-gram already seen earlier in the same text."""
    text_indices = parent_indices(words.offsets)
    ends = np.arange(1, len(text_indices) + 1)
    ngram_hashes = span_hashes(
        words.hashes, np.maximum(ends - n, words.offsets[text_indices]), ends
    )
    codes = (
        pa.array(ngram_hashes ^ splitmix64(text_indices.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Codes are assigned in first-seen order, so only a new n-gram increases the running maximum.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
