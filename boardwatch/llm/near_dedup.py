"""Group near-duplicate documents by the weighted Jaccard similarity of their word shingles.

BagMinHash signatures are split into LSH bands, and documents that match on a band share a bucket.
Every match is verified against the actual shingle bags. Identical bags are deduplicated first.

An oversized bucket may hold near duplicates, or dissimilar documents that share a passage. It is
neither truncated nor expanded into all pairs. Instead, prefix filtering rebuckets its members by
their rarest shingles, at least one of which similar bags must share; see Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection" (WWW 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from boardwatch.llm.hashing import splitmix64
from boardwatch.llm.linking import cluster_bucket_members
from boardwatch.llm.texts import (
    SLICE_BYTES,
    binary_array,
    nest_row,
    document_key,
    flatten,
    batch_slices,
    text_udf,
    utf8,
)
from boardwatch.operators.joins import (
    broadcast_if_small,
    prefilter_by_key,
    null_safe_join,
)
from boardwatch.sources.workspace import save, save_and_count

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 at the threshold and far lower
    for more similar pairs. Buckets with more than `crowd` members are split with no loss of recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    crowd: int = 8


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (the lowest id in its class) and `class_size`.

    Classes are connected components of similar documents. Null and empty texts form one class.
    Duplicate input rows are preserved, and a class with only null ids has a null `class_id`.
    """
    return _assign_classes(documents, config).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per class: the one with the lowest `doc_id`, nulls last."""
    duplicates = _assign_classes(documents, config).where("class_size > 1")
    key_counts = duplicates.groupBy("doc", "is_first").count()
    duplicate_keys, num_keys = save_and_count(
        key_counts.where("NOT is_first OR count > 1")
    )

    def select_keys(condition: str) -> DataFrame:
        return broadcast_if_small(
            duplicate_keys.where(condition).select("doc"), num_keys, row_bytes=64
        )

    keyed_rows = nest_row(documents, doc=document_key())
    unique_rows = keyed_rows.join(select_keys("true"), "doc", "left_anti")
    # Rows with the same id and text share a key, so a join alone would keep all of them.
    tied_rows = keyed_rows.join(select_keys("is_first"), "doc", "left_semi")
    deduplicated = tied_rows.groupBy("doc").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _assign_classes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc` key and class, with `is_first` flagging the class's lowest key."""
    texts = documents.select(
        "doc_id", document_key().alias("doc"), utf8().alias("text")
    )
    signatures = save(
        texts.withColumn("signed", _compute_lsh_signature(config)).select(
            "doc_id", "doc", "signed.*"
        )
    )
    representative_aggs = F.min("doc").alias("doc"), F.any_value("bands").alias("bands")
    bags = save(signatures.groupBy("node").agg(*representative_aggs))
    bucket_members = bags.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = bucket_members.groupBy("bucket").count().where("count > 1")
    candidates = save(null_safe_join(bucket_members, bucket_sizes, ["bucket"]))
    candidate_keys = save(
        bags.join(candidates, "node", "left_semi").select("node", "doc")
    )
    candidate_texts = (
        prefilter_by_key(texts, candidate_keys, "doc")
        .dropDuplicates(["doc"])
        .join(candidate_keys, "doc")
    )
    components = _cluster_candidates(
        candidates, save(candidate_texts.select("node", "text")), config
    )
    members = signatures.join(components, "node", "left")
    members = save(
        members.selectExpr("doc_id", "doc", "coalesce(component, node) AS class")
    )
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("class_id"),
        F.min("doc").alias("first"),
        F.count("*").alias("class_size"),
    )
    return null_safe_join(members, classes, ["class"]).withColumn(
        "is_first", F.expr("doc = first")
    )


def _compute_lsh_signature(config: SimilarityConfig) -> Column:
    """Compute each text's 128-bit shingle bag digest (`node`) and LSH band hashes (`bands`)."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        entry_hashes = bags.shingles ^ splitmix64(bags.counts.view(np.uint64))
        digest_halves = [
            np.add.reduceat(splitmix64(entry_hashes, i), bags.offsets[:-1])
            for i in range(2)
        ]
        signatures = compute_signatures(bags, config.bands * config.rows)
        band_hashes = (
            splitmix64(signatures).reshape(-1, config.rows).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(texts) + 1)
        columns = [
            binary_array(np.column_stack(digest_halves).ravel(), 2 * offsets),
            pa.ListArray.from_arrays(config.bands * offsets, band_hashes),
        ]
        return pa.StructArray.from_arrays(columns, ["node", "bands"])

    return text_udf(hash_texts, "node binary, bands array<long>")("text")


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each candidate bag a `component`, comparing it with its bucket's pivot first."""
    is_oversized = F.col("count") > config.crowd
    texts_to_rebucket = texts.join(candidates.where(is_oversized), "node", "left_semi")
    # Members of small buckets get placeholder statistics that never prune a pair.
    zero_stats = (f"0L AS {name}" for name in ("weight", "rest", "common"))
    zero_parity = f"array_repeat(0L, {_PARITY_WORDS}) AS parity"
    small_buckets = candidates.where(~is_oversized).selectExpr(
        "bucket", "node", *zero_stats, zero_parity
    )
    members = save(
        _build_prefix_buckets(texts_to_rebucket, config).unionByName(small_buckets)
    )
    pivots = members.groupBy("bucket").agg(
        F.expr("min(struct(weight - rest, node, weight, rest, common, parity)) AS b"),
        F.min("weight").alias("lightest"),
    )
    # Similar bags overlap by at least this fraction of their combined weight, and the entire
    # overlap lies in the suffix starting at their rarest shared shingle.
    min_overlap_ratio = config.threshold / (1 + config.threshold) - 1e-9
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    max_overlap = (
        f"least(a.rest, b.rest, (a.common + b.common - ({hamming_distance})) DIV 2)"
    )
    may_match = F.expr(f"{max_overlap} >= {min_overlap_ratio}D * (a.weight + b.weight)")
    with_pivots = null_safe_join(members, pivots, ["bucket"])
    eligible = save(
        with_pivots.where(f"rest >= {min_overlap_ratio}D * (weight + lightest)")
    )
    pivot_pairs = eligible.select(F.struct(*members.columns).alias("a"), "b").where(
        may_match
    )
    return cluster_bucket_members(
        eligible.select(*members.columns),
        pivot_pairs.selectExpr("a.node AS a", "b.node AS b").where("a <> b"),
        may_match,
        texts,
        lambda pairs: pairs.withColumn("overlap", _exact_jaccard(config)).where(
            F.col("overlap") >= config.threshold
        ),
    )


def _build_prefix_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket each bag by its rarest shingles, with its total `weight` and suffix weight `rest`.

    `common` is the weight of the shingles that also occur in another bag. Each of those flips one
    bit of `parity`, so the Hamming distance between two parity bitmaps is a lower bound on the
    number of differing shingles. This prunes near misses without reading their texts.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        weights = np.repeat(
            np.add.reduceat(bags.counts, bags.offsets[:-1]), np.diff(bags.offsets)
        )
        columns = [bags.shingles.view(np.int64), bags.counts, weights]
        entries = pa.StructArray.from_arrays(columns, ["bucket", "copies", "weight"])
        return pa.ListArray.from_arrays(bags.offsets, entries)

    entries = text_udf(
        extract_shingles, "array<struct<bucket long, copies long, weight long>>"
    )("text")
    saved_bags = save(texts.select("node", entries.alias("entries")))
    shingles = saved_bags.select("node", F.inline("entries"))
    doc_frequencies = shingles.groupBy("bucket").count().where("count > 1")
    shared_shingles = null_safe_join(shingles, doc_frequencies, ["bucket"])
    word = f"pmod(shiftright(bucket, 6), {_PARITY_WORDS})"
    bit = "int(bucket & 63)"
    masks = (
        f"IF({word} = {n}, shiftleft(copies % 2, {bit}), 0)"
        for n in range(_PARITY_WORDS)
    )
    parity = F.array(*(F.bit_xor(F.expr(mask)) for mask in masks))
    bag_stats = shared_shingles.groupBy("node").agg(
        F.sum("copies").alias("common"), parity.alias("parity")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    suffix_weight = F.sum("copies").over(frequency_window)
    return (
        shared_shingles.select("bucket", "node", "weight", suffix_weight.alias("rest"))
        .where(F.col("rest") >= (config.threshold - 1e-9) * F.col("weight"))
        .join(bag_stats, "node")
    )


def _exact_jaccard(config: SimilarityConfig) -> Column:
    """Compute the exact weighted Jaccard similarity of `text_a` and `text_b`."""

    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for batch in batch_slices(flatten(left)[1] + flatten(right)[1], SLICE_BYTES):
            texts = pa.concat_arrays([left[batch], right[batch]]).dictionary_encode()
            bags = build_shingle_bags(texts.dictionary, config.shingle_words)
            pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
            scores += [
                weighted_jaccard(bags, left_idx, right_idx)
                for left_idx, right_idx in pairs
            ]
        return pa.array(scores, pa.float64())

    return F.arrow_udf(score_pairs, "double").asNondeterministic()("text_a", "text_b")
