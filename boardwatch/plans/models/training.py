"""Shared helpers for tokenization, feature hashing, model training and persistence."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.functions.text import tag_set, words
from boardwatch.sources.workspace import cached

# Feature hashing bounds the model size without dropping any tokens.
MAX_WIDTH = 1 << 18
_WEIGHTS_PER_TOKEN = 4


class FeatureSpace(NamedTuple):
    width: int
    examples: int

    def vectorizer(self) -> Transformer:
        """Return a transformer that hashes `tokens` into a binary `features` vector."""
        return HashingTF(
            numFeatures=self.width, binary=True, inputCol="tokens", outputCol="features"
        )


def tokenize_job(
    categoricals: tuple[str, ...] = (),
    texts: tuple[str, ...] = (),
    tags: str | None = None,
) -> Column:
    """Build distinct `column=value` tokens from `categoricals`, the words in `texts`, and `tags`."""

    def add_prefix(name: str, value: Column | str) -> Column:
        return F.concat_ws("=", F.lit(name), value)

    token_arrays = [F.array(*(add_prefix(name, name) for name in categoricals))]
    # Words contain no spaces, so a join and split prefixes them all without a per-word call.
    token_arrays += [
        F.split(add_prefix(name, F.array_join(words(name), f" {name}=")), " ")
        for name in texts
    ]
    token_arrays += (
        [F.transform(tag_set(tags), lambda tag: add_prefix(tags, tag))] if tags else []
    )
    return F.array_distinct(F.concat(*token_arrays)).alias("tokens")


def fit_feature_space(train_df: DataFrame, max_features: int) -> FeatureSpace:
    """Size the feature space to keep hash collisions rare, and count the training examples."""
    vocab_size, num_examples = (
        train_df.selectExpr("posexplode_outer(tokens) AS (position, token)")
        .selectExpr(
            "approx_count_distinct(token)", "count_if(coalesce(position, 0) = 0)"
        )
        .first()
    )
    num_features = 1 << max(_WEIGHTS_PER_TOKEN * vocab_size, 2048).bit_length()
    return FeatureSpace(min(num_features, max_features), num_examples)


def fit(
    train_df: DataFrame,
    feature_space: FeatureSpace,
    estimator: Estimator,
    *post_stages: Transformer,
) -> PipelineModel:
    """Fit `estimator` to predict `label` and return a pipeline that takes `tokens` as input."""
    vectorizer = feature_space.vectorizer()
    with cached(vectorizer.transform(train_df).select("features", "label")) as vectors:
        return PipelineModel([vectorizer, estimator.fit(vectors), *post_stages])


def store(model: PipelineModel, output_dir: str) -> PipelineModel:
    """Save a model to `<output_dir>/model` and reload it, so scoring uses the persisted model."""
    model.write().overwrite().save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")
