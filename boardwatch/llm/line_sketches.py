"""Find candidate lines within a small edit distance, using only built-in Spark functions.

An edit changes only the character n-grams that overlap it, so similar lines share many n-grams
even if they have few words. Each line gets a 64-hash MinHash sketch, and lines that match on a
band of three hashes share an LSH bucket. The search is probabilistic, and recall is highest when
edits are close together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.sources.workspace import configured, save

_NUM_HASHES = 64
# Band n uses the hashes at these offsets from n, so any two bands share at most one hash.
_BAND_OFFSETS = (0, 1, 3)
# A pass over this many bands shuffles roughly as many bytes as the input text.
_BANDS_PER_PASS = 4
# For small inputs, fewer passes with more bands each find the same buckets faster.
_SMALL_INPUT_SKETCHES = 125_000
_BANDS_PER_SMALL_PASS = 16
# Spark retains metadata for every task, so passes also grow until each task has this many rows.
_ROWS_PER_TASK = 10_000
_NGRAMS_PER_ROW = 16
# Each 31-bit n-gram hash is shifted left by one and has its sign bit flipped. Its 32-bit products
# with odd multipliers then sort like the products modulo 2 ** 31, so overflow replaces the modulo.
_SIGN_BIT = "shiftleft(1, 31)"
# The n-gram size starts at two and grows by one at each of these line lengths, because unrelated
# long lines would share most short n-grams.
_NGRAM_LENGTH_THRESHOLDS = (16, 32, 80, 200, 800, 3200)
# Each bit plane is a long that holds one bit of every hash.
_BIT_PLANES = ("plane0", "plane1", "plane2", "plane3")
_MISMATCH_MASK_SQL = " | ".join(f"(a.{plane} ^ b.{plane})" for plane in _BIT_PLANES)
_MATCHING_HASHES_SQL = f"{_NUM_HASHES} - bit_count({_MISMATCH_MASK_SQL})"
# Within a bucket, unrelated lines match on about 10 hashes, versus 26 if half their n-grams match.
_MIN_MATCHING_HASHES = 20


def sketch_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute MinHash sketches of each `node`'s `text`, one per applicable n-gram `size`.

    The sizes cover the line itself and any shorter line it could match. N-grams are grouped by
    every column except `text`, so input already partitioned by a subset of them is not reshuffled.
    Each hash has 16 bits: one in each bit plane and the rest in its own column.
    """

    def ngram_size_sql(length_sql: str) -> str:
        return " + ".join(
            ["2", *(f"int({length_sql} >= {n})" for n in _NGRAM_LENGTH_THRESHOLDS)]
        )

    def ngram_hash_sql(n: int) -> str:
        hash_sql = (
            f"xxhash64(substr(wide, 4 * least(at + {n}, last) + 1, 4 * size)) >>> 33"
        )
        return f"shiftleft(int({hash_sql}), 1) ^ {_SIGN_BIT} AS gram{n}"

    def min_product_agg(n: int) -> Column:
        multiplier = pow(48271, n + 2, 2**31 - 1) | 1
        products = (f"gram{k} * {multiplier}" for k in range(_NGRAMS_PER_ROW))
        return F.expr(f"min(least({', '.join(products)})) AS least{n}")

    def minhash_sql(n: int) -> str:
        return f"xxhash64(bigint((least{n} ^ {_SIGN_BIT}) >>> 1)) AS hash{n}"

    def packed_nibbles_sql(start: int) -> str:
        low_bits = (
            f"shiftleft(hash{n} & 15L, {n - start})"
            for n in range(start, _NUM_HASHES, 4)
        )
        return f"{' | '.join(low_bits)} AS nibbles{start}"

    def bit_plane_sql(bit: int) -> str:
        mask = 0x1111111111111111
        return " | ".join(
            f"shiftleft((nibbles{n} >> {bit}) & {mask}L, {n})" for n in range(4)
        )

    min_match_length = f"ceil(length * {min_similarity:.6f}BD)"
    ngram_sizes = (
        f"sequence({ngram_size_sql(min_match_length)}, {ngram_size_sql('length')})"
    )
    padding = "repeat(' ', size - 1)"
    grouped_ngrams = (
        lines.selectExpr("*", "length(text) AS length")
        .selectExpr("*", f"explode_outer({ngram_sizes}) AS size")
        # A fixed-width encoding lets substr slice without scanning from the start of the line.
        .selectExpr("*", f"encode({padding} || text || {padding}, 'UTF-32') AS wide")
        .selectExpr("*", "length + size - 2 AS last")
        .selectExpr("*", f"explode_outer(sequence(0, last, {_NGRAMS_PER_ROW})) AS at")
        .selectExpr("*", *map(ngram_hash_sql, range(_NGRAMS_PER_ROW)))
        .groupBy(*lines.drop("text").columns, "length", "size")
    )
    # Disable ANSI mode: the products overflow by design. The casts cannot overflow, so checks
    # would only enlarge their generated code.
    with configured(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        min_products = grouped_ngrams.agg(*map(min_product_agg, range(_NUM_HASHES)))
        line_cols = ["node", "length", "size"]
        hashes = _add_codegen_barrier(min_products).selectExpr(
            *line_cols, *map(minhash_sql, range(_NUM_HASHES))
        )
        with_nibbles = _add_codegen_barrier(hashes).selectExpr(
            "*", *map(packed_nibbles_sql, range(4))
        )
        return _add_codegen_barrier(with_nibbles).selectExpr(
            *line_cols,
            *(
                f"{bit_plane_sql(bit)} AS {name}"
                for bit, name in enumerate(_BIT_PLANES)
            ),
            *(
                f"int(hash{n} & 65535) >> {len(_BIT_PLANES)} AS hash{n}"
                for n in range(_NUM_HASHES)
            ),
        )


def find_candidate_buckets(
    sketches: DataFrame, num_sketches: int, min_similarity: float
) -> DataFrame:
    """Return the `buckets` in which each materialized sketch has a candidate match, if any.

    The semi join stops at the first match without generating pairs. Bands are processed in passes
    to keep each shuffle small. The result has one row per matched sketch, keyed by `node` and
    `size`, with the candidates that `build_ngram_candidate_pairs` selects from.
    """
    # Comparing sizes makes both sides project the same columns, so they reuse one shuffle.
    same_bucket = F.expr(
        "a.bucket = b.bucket AND a.node <> b.node AND a.size - b.size = 0"
    )
    join_condition = same_bucket & is_sketch_match(min_similarity)
    bands_per_pass = (
        _BANDS_PER_PASS
        if num_sketches > _SMALL_INPUT_SKETCHES
        else _BANDS_PER_SMALL_PASS
    )
    num_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while (
        bands_per_pass < _NUM_HASHES
        and bands_per_pass * num_sketches < num_partitions * _ROWS_PER_TASK
    ):
        bands_per_pass *= 2
    pass_results = []
    for first_band in range(0, _NUM_HASHES, bands_per_pass):
        buckets = ", ".join(
            map(_bucket, range(first_band, first_band + bands_per_pass))
        )
        members = sketches.selectExpr(
            "node",
            "length",
            "size",
            *_BIT_PLANES,
            f"explode_outer(array({buckets})) AS bucket",
        )
        matched = members.alias("a").join(
            members.alias("b"), join_condition, "left_semi"
        )
        pass_results.append(
            save(_with_bucket_matches(matched.alias("matched"), min_similarity))
        )
    by_sketch = (
        reduce(DataFrame.union, pass_results)
        .repartition("node")
        .groupBy("node", "size")
    )
    return save(
        by_sketch.agg(
            F.collect_list("bucket").alias("buckets"), *_best_match_aggregates()
        )
    )


def select_sketch_features(sketches: DataFrame) -> DataFrame:
    """Select the columns that `is_sketch_match` compares, keyed by `node` and `size`."""
    return sketches.select("node", "size", "length", *_BIT_PLANES)


def is_sketch_match(min_similarity: float) -> Column:
    """Check that bucket members `a` and `b` have similar lengths and above-chance hash overlap."""
    lengths = "a.length, b.length"
    return F.expr(f"""{_MATCHING_HASHES_SQL} >= {_MIN_MATCHING_HASHES}
        AND least({lengths}) >= greatest({lengths}) * {min_similarity:.6f}BD""")


def build_ngram_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each `node` with its most similar and its lowest-id preceding match across buckets."""
    return (
        members.where("closest IS NOT NULL")
        .groupBy("node")
        .agg(*_best_match_aggregates())
        .selectExpr("explode(array(closest, earliest)) AS a", "node AS b")
    )


def _best_match_aggregates() -> list[Column]:
    return [
        F.max("agreeing").alias("agreeing"),
        F.max_by("closest", "agreeing").alias("closest"),
        F.min("earliest").alias("earliest"),
    ]


def _add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op that separates wide projections, which would be too large to compile if merged."""
    return df.selectExpr("*", "explode_outer(array(0)) AS once").drop("once")


def _with_bucket_matches(members: DataFrame, min_similarity: float) -> DataFrame:
    """Pick each row's `closest` and `earliest` match from its bucket's first and previous rows."""
    bucket_window = Window.partitionBy("bucket").orderBy("node")
    sketch = F.struct("node", "length", *_BIT_PLANES)
    df = members.select("bucket", "node", "size", sketch.alias("b")).withColumns(
        {
            "head": F.first("b").over(bucket_window),
            "prior": F.lag("b").over(bucket_window),
        }
    )
    match_score = F.when(
        F.expr("a.node <> b.node") & is_sketch_match(min_similarity),
        F.expr(_MATCHING_HASHES_SQL),
    )
    for name in ("head", "prior"):
        df = df.withColumn("a", F.col(name)).withColumn(f"with_{name}", match_score)
    head_match, prior_match = (
        f"nvl2(with_{name}, {name}.node, NULL)" for name in ("head", "prior")
    )
    return df.selectExpr(
        "bucket",
        "node",
        "size",
        "greatest(with_head, with_prior) AS agreeing",
        f"if(with_head >= zeroifnull(with_prior), head.node, {prior_match}) AS closest",
        f"least({head_match}, {prior_match}) AS earliest",
    )


def _bucket(band: int) -> str:
    indices = [(band + offset) % _NUM_HASHES for offset in _BAND_OFFSETS]
    mask = " | ".join(f"shiftleft(1L, {n})" for n in indices)
    key_parts = [
        *(f"hash{n}" for n in indices),
        *(f"{plane} & ({mask})" for plane in _BIT_PLANES),
    ]
    return f"xxhash64({band}, size, {', '.join(key_parts)})"
