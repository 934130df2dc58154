"""Quality classifier tests. Low-quality samples are generated by corrupting synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from boardwatch.llm.jobs import classify_quality, with_quality_score
from boardwatch.llm.quality_classifier import (
    PASSAGE_WORDS,
    encode_passages,
    fit_quality_model,
    score_quality,
    train,
    init_model,
)
from boardwatch.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, frame, rows_of

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_noisy_text(seed: int, n_passages: int, noisy_index: int | None) -> str:
    passages = [
        generate_text(1000 * seed + i, PASSAGE_WORDS) for i in range(n_passages)
    ]
    return " ".join(
        passage.replace("a", "$") if i == noisy_index else passage
        for i, passage in enumerate(passages)
    )


def encode_texts(texts):
    return encode_passages(pa.array([text.encode() for text in texts], pa.binary()))


def test_gradient_matches_finite_differences():
    bags = encode_texts([generate_noisy_text(1, 3, 1), "", generate_text(2, 300)])
    labels = np.array([0.0, 1.0, 1.0])
    model = init_model()._replace(output=np.linspace(-1, 1, 32))
    rng = np.random.default_rng(0)

    def compute_loss(name, delta):
        score = (
            model._replace(**{name: getattr(model, name) + delta}).forward(bags).score
        )
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in model.gradient(bags, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_detects_noisy_passage_at_end_of_long_text():
    texts = [
        generate_noisy_text(n, 1 + n % 5, n % 5 if n % 2 else None) for n in range(120)
    ]
    model = train(
        encode_texts(texts), np.array([1.0 - n % 2 for n in range(120)]), steps=300
    )
    activations = model.forward(
        encode_texts(
            [generate_noisy_text(500, 12, 11), generate_noisy_text(501, 12, None)]
        )
    )
    assert activations.score[0] < 0.3 < 0.7 < activations.score[1]
    assert activations.attention[:12].argmax() == 11


def test_held_out_recall_per_class(spark, large_sample_data):
    labels_df = read_corpus_table(spark, large_sample_data, "labels")
    scored_df = classify_quality(spark, large_sample_data)
    test_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    recall = (test_pdf.predicted == test_pdf.quality).groupby(test_pdf.quality).mean()
    assert recall[0] > 0.9 and recall[1] > 0.98


def test_scores_edge_cases_without_leaking_held_out_labels(spark):
    docs_df = documents(
        spark,
        [*((n, generate_noisy_text(n, 1, n % 2)) for n in range(20)), *EDGE_CASE_ROWS],
    )
    label_rows = [(n, n % 2) for n in range(20)] + [
        (None, 1),
        (900, 0),
        (901, None),
        (904, 0),
        (904, 1),
    ]
    baseline_df, relabeled_df = (
        with_quality_score(docs_df, frame(spark, LABEL_SCHEMA, labels))
        for labels in (
            label_rows,
            [(n, 0 if n in (5, 7) else label) for n, label in label_rows],
        )
    )
    scores = rows_of(baseline_df.select("doc_id", "text", "score"))
    assert len(scores) == 20 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in scores
    )
    assert len({score for _, text, score in scores if not text}) == 1
    assert_rows_equal(relabeled_df.select("doc_id", "text", "score"), scores)
    assert_extra_columns_preserved(baseline_df, replaced=["score"])


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(documents(spark, []), frame(spark, LABEL_SCHEMA, []))
    assert_rows_equal(
        score_quality(documents(spark, [(1, "a")]), model).select("score"), [(0.5,)]
    )
    assert_rows_equal(score_quality(documents(spark, []), model), [])
