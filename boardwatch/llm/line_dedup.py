"""Remove exact and near-duplicate lines using only Spark built-in functions.

Each line is normalised to its lower-cased words, and its fingerprint is the 64-bit SimHash of that
word set. Fingerprints within Hamming distance d differ in at most d blocks, so a join on blocks
finds them; see Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
Except in long lines, changing one word flips far more bits than that, so lines that share many
character n-grams are also candidates. Candidates are verified by edit similarity, and matching
lines are clustered into connected components.

Exact duplicates are aggregated first, so the similarity search runs once per distinct line.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.line_sketches import (
    find_candidate_buckets,
    build_ngram_candidate_pairs,
    is_sketch_match,
    sketch_lines,
    select_sketch_features,
)
from boardwatch.llm.linking import filter_multi_class_buckets, cluster_bucket_members
from boardwatch.llm.texts import nest_row, document_key, unnest_row
from boardwatch.operators.joins import null_safe_join
from boardwatch.sources.workspace import save, save_and_count, eager_shuffle_cleanup

# Blocks are sized so that a bucket holds at most about 2 ** _BUCKET_BITS unrelated lines.
_BUCKET_BITS = 6
_LOOKBACK_ROWS = 8
# The maximum that the highest 4-bit counter can hold without overflowing into the sign bit.
_HASHES_PER_ROW = 7
# Unrelated texts rarely share a substring of this length.
_PROBE_CHARS = 12
_SEGMENT_CHARS = 48
_JAVA_LEVENSHTEIN = "'org.apache.commons.lang3.StringUtils', 'getLevenshteinDistance'"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_LINE_KEY = ["fingerprint", "digest"]
_DOC_KEY = ["id", "version"]


def remove_similar_lines(
    documents: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate lines from `text` and add `removed_lines`, their zero-based positions.

    Two normalised lines match if `1 - edit distance / longer length` is at least `min_similarity`.
    Lines are compared if their character n-gram sketches match, and always if their fingerprints
    differ in at most `max_distance` bits. Each connected component keeps the occurrence with the
    lowest `doc_id` and position, with null ids sorted last.

    Lines without a letter or digit are always kept, and null text stays null. Rows with the same id
    and text are treated as one document and get the same result.
    """
    texts = documents.select(document_key().alias("doc"), "text").selectExpr(
        "doc.id", "doc.digest AS version", "text"
    )
    exploded = texts.select(
        *_DOC_KEY, F.posexplode_outer(F.split("text", "\n")).alias("at", "line")
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        lines = save(fingerprint_lines(exploded)).selectExpr(
            "fingerprint",
            "digest",
            "struct(struct(id, version AS digest) AS doc, at) AS place",
        )
        distinct_lines, n_distinct = save_and_count(
            lines.groupBy(*_LINE_KEY)
            .agg(F.min("place").alias("first"), F.count("*").alias("occurrences"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        masks = block_masks(n_distinct, max_distance)
        first_seen = save(
            _find_first_occurrences(
                distinct_lines, texts, masks, max_distance, min_similarity
            )
            .unionByName(
                distinct_lines.where("occurrences > 1").select(*_LINE_KEY, "first")
            )
            .groupBy(*_LINE_KEY)
            .agg(F.min("first").alias("first"))
        )
        duplicates = (
            lines.join(first_seen, _LINE_KEY).where("place <> first").select("place.*")
        )
        positions = F.sort_array(F.collect_set("at"))
        removed_lines = save(duplicates.groupBy("doc").agg(positions.alias("removed")))
    return _drop_lines(documents, removed_lines)


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with the `digest` and `fingerprint` of its words. Drop lines with no words.

    A fingerprint bit is set if it is set in more than half of the word hashes. Spark generates code
    for aggregations but not for lambdas, so an aggregation counts the bits: each small batch of
    hashes is summed into 4-bit counters, and those into 32-bit counters, packed two per long.
    """
    other_cols = lines.drop("line").columns
    low_bits = f"{1 << 32 | 1}L"
    hashes = F.transform(_split_words(F.col("line")), lambda word: F.xxhash64(word))
    hash_batch = [
        f"coalesce(get(hashes, start + {n}), 0L)" for n in range(_HASHES_PER_ROW)
    ]

    def build_narrow_counters(bit: int) -> str:
        terms = (
            f"(shiftright({value}, {bit}) & {0x1111111111111111}L)"
            for value in hash_batch
        )
        return f"{' + '.join(terms)} AS narrow{bit}"

    def build_wide_counters(bit: int) -> Column:
        total = f"sum(shiftright(narrow{bit % 4}, {bit - bit % 4}) & (15 * {low_bits}))"
        return F.expr(total).alias(f"wide{bit}")

    # Duplicate rows add their words more than once, so count the words in the same aggregation.
    n_words = F.expr(f"sum(least(n - start, {_HASHES_PER_ROW})) AS voters")
    # Adding this bias sets bit 30 of a counter if and only if the count is a majority.
    bias = f"{low_bits} * ({2**30 - 1} - voters DIV 2)"
    bit_exprs = (
        f"shiftleft(shiftright(lead + wide{b}, 30) & {low_bits}, {b})"
        for b in range(32)
    )
    return (
        lines.withColumn("hashes", F.array_remove(hashes, F.xxhash64(F.lit(""))))
        .selectExpr(
            *other_cols,
            "xxhash64(hashes) AS digest",
            "array_distinct(hashes) AS hashes",
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, array_size(hashes), {_HASHES_PER_ROW})) start",
        )
        .selectExpr("*", "size(hashes) AS n", *map(build_narrow_counters, range(4)))
        .where("start < n")
        .groupBy(*other_cols, "digest")
        .agg(n_words, *map(build_wide_counters, range(32)))
        .withColumn("lead", F.expr(bias))
        .selectExpr(*other_cols, "digest", f"{' | '.join(bit_exprs)} AS fingerprint")
    )


def block_masks(n_lines: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    More lines need longer keys, and so more and smaller blocks. This affects only performance.
    """
    key_bits = max(math.log2(max(n_lines, 1)) - _BUCKET_BITS, 1)
    n_blocks = max(math.ceil(64 * max_distance / (64 - key_bits)), 1)
    blocks = [
        sum(1 << bit for bit in range(first, 64, n_blocks)) for first in range(n_blocks)
    ]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _split_words(line: Column) -> Column:
    """Split a line into lower-cased words. Consecutive separators produce empty strings."""
    return F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]")


def _bucket_keys(masks: list[int]) -> Column:
    buckets = (
        f"xxhash64({table}, fingerprint & {mask}L)" for table, mask in enumerate(masks)
    )
    return F.expr(f"array({', '.join(buckets)})")


def _explode_buckets(lines: DataFrame, masks: list[int]) -> DataFrame:
    return lines.withColumn("bucket", F.explode(_bucket_keys(masks)))


def _filter_candidate_lines(
    distinct_lines: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Keep lines with a candidate. The semi join stops at the first match and builds no pairs."""
    fingerprints = distinct_lines.groupBy("fingerprint").agg(
        F.expr("count(*) > 1 AS is_shared")
    )
    members = _explode_buckets(fingerprints, masks)
    condition = f"""a.bucket = b.bucket AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}
        AND (a.fingerprint <> b.fingerprint OR (a.is_shared AND b.is_shared))"""
    matches = members.alias("a").join(
        members.alias("b"), F.expr(condition), "left_semi"
    )
    return distinct_lines.join(matches, "fingerprint", "left_semi").select(
        "fingerprint", "node"
    )


def _normalise_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct line's `node` and normalised `text`, partitioned by first document."""
    positions = distinct_lines.selectExpr(
        "node", "first.doc.id", "first.doc.digest AS version", "first.at"
    )
    doc_positions = positions.groupBy(*_DOC_KEY).agg(
        F.collect_list(F.struct("node", "at")).alias("wanted")
    )
    words = _split_words(F.expr("lines[at]"))
    return (
        texts.dropDuplicates(_DOC_KEY)
        .join(doc_positions, _DOC_KEY)
        .select(*_DOC_KEY, F.split("text", "\n").alias("lines"), "wanted")
        .select(*_DOC_KEY, "lines", F.inline("wanted"))
        .select(
            *_DOC_KEY,
            "node",
            F.array_join(F.array_remove(words, ""), " ").alias("text"),
        )
    )


def _find_first_occurrences(
    distinct_lines: DataFrame,
    texts: DataFrame,
    masks: list[int],
    max_distance: int,
    min_similarity: float,
) -> DataFrame:
    """For each line with a candidate, return the `first` occurrence in its connected component."""
    simhash_lines = save(_filter_candidate_lines(distinct_lines, masks, max_distance))
    is_simhash_match = F.expr(
        f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}"
    )
    simhash_buckets = simhash_lines.select(_bucket_keys(masks).alias("buckets"), "node")
    simhash_pairs = (
        _build_candidate_pairs(simhash_lines, masks)
        .where(is_simhash_match)
        .selectExpr("a.node AS a", "b.node AS b")
    )
    sketches, count = save_and_count(
        sketch_lines(_normalise_lines(distinct_lines, texts), min_similarity)
    )
    ngram_buckets = find_candidate_buckets(sketches, count, min_similarity)
    members = ngram_buckets.select("buckets", "node", "size").unionByName(
        simhash_buckets, True
    )

    def add_features(lines: DataFrame) -> DataFrame:
        bucketed = filter_multi_class_buckets(
            lines.withColumn("bucket", F.explode("buckets")).drop("buckets")
        )
        # A bucket holds either SimHash or n-gram members; the other predicate evaluates to null.
        features = select_sketch_features(sketches).unionByName(
            simhash_lines, allowMissingColumns=True
        )
        # A pair gets the same result in every shared bucket of one type, so only check the first.
        window = Window.partitionBy("node", "size").orderBy("bucket")
        prev_buckets = F.collect_list("bucket").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return null_safe_join(
            bucketed.withColumn("before", prev_buckets), features, ["node", "size"]
        )

    candidates = save(
        distinct_lines.join(members.select("node").distinct(), "node", "left_semi")
    )
    components = cluster_bucket_members(
        members,
        simhash_pairs.union(build_ngram_candidate_pairs(ngram_buckets)),
        (is_simhash_match | is_sketch_match(min_similarity))
        & ~F.arrays_overlap("a.before", "b.before"),
        save(_normalise_lines(candidates, texts).drop(*_DOC_KEY)),
        lambda pairs: _filter_similar_pairs(pairs, min_similarity),
        add_features,
    )
    clustered = save(
        candidates.join(components, "node").select(*_LINE_KEY, "first", "component")
    )
    first_seen = clustered.groupBy("component").agg(F.min("first").alias("first"))
    return null_safe_join(clustered.drop("first"), first_seen, ["component"]).select(
        *_LINE_KEY, "first"
    )


def _build_candidate_pairs(candidates: DataFrame, masks: list[int]) -> DataFrame:
    """Build a few candidate pairs per line, enough to connect most of each cluster.

    Each line is paired with its fingerprint's representative. In each of its buckets, that line is
    paired with the most frequent fingerprint and the nearest of the few preceding it in sort order.
    """
    lines = candidates.selectExpr("struct(fingerprint, node) AS a", "fingerprint")
    representatives = save(
        lines.groupBy("fingerprint").agg(
            F.min("a").alias("b"), F.count("*").alias("lines")
        )
    )
    bucket_window = Window.partitionBy("bucket", F.shiftright("fingerprint", 56))
    ordered_window = bucket_window.orderBy("fingerprint")
    preceding = (
        F.lag("b", offset + 1).over(ordered_window) for offset in range(_LOOKBACK_ROWS)
    )
    nearest = """array_min(transform(array_compact(earlier),
        other -> struct(bit_count(other.fingerprint ^ b.fingerprint), other AS node))).node"""
    representative_pairs = (
        _explode_buckets(representatives, masks)
        .withColumn("earlier", F.array(*preceding))
        .withColumn("commonest", F.max(F.struct("lines", "b")).over(bucket_window))
        .selectExpr(f"explode(array(commonest.b, {nearest})) AS a", "b")
    )
    member_pairs = lines.join(representatives, "fingerprint").select("a", "b")
    return member_pairs.union(representative_pairs).where("a <> b")


def _filter_similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the pairs within the allowed edit distance.

    Common leading and trailing words are stripped. Cheap upper bounds are tried first: the cost of
    substituting the differing words, aligned from a similar end. Trimming equal amounts from the
    ends of two lines never increases their distance, so a short slice gives a lower bound that
    rejects most unrelated pairs. Prefixes, suffixes and middles are checked this way unless they
    share a probe substring. If all three share one, a segment-wise upper bound is tried. Only pairs
    that are still undecided need the full Levenshtein computation.
    """

    def count_common_prefix(a: str, b: str) -> str:
        matches = f"zip_with({a}, {b}, (x, y) -> x <=> y)"
        return f"int(array_position({matches} || array(false), false)) - 1"

    def within_substitution_bound(a: str, b: str) -> str:
        costs = f"zip_with({a}, {b}, (x, y) -> if(x <=> y, 0, greatest(length(x), length(y)) + 1))"
        return f"aggregate({costs}, 0, (n, more) -> n + more) <= allowed"

    starts = ("1", "cut + 1", "int(cut DIV 2) + 1")
    slices = [
        f"substr(text_{side}, {start}, length(text_{side}) - cut) AS {side}{n}"
        for n, start in enumerate(starts)
        for side in "ab"
    ]

    def shares_substring(n: int) -> str:
        offsets = (f"int(length(a{n}) * {quarters}L DIV 4)" for quarters in (1, 3))
        return " OR ".join(
            f"contains(b{n}, substr(a{n}, {i}, {_PROBE_CHARS}))" for i in offsets
        )

    # Unrelated text needs over two edits per three characters, with higher variance for short text.
    trim = "greatest(greatest(length(text_a), length(text_b)) - int(allowed * 3L DIV 2) - 4, 0)"
    prefilters = (
        f"(alike{n} OR {_within_edit_distance_sql(f'a{n}', f'b{n}')})"
        for n in range(len(starts))
    )
    segment_check = (
        f"alike0 AND alike1 AND alike2 AND {_anchored_edit_bound_sql()} <= allowed"
    )
    exact_check = _within_edit_distance_sql("text_a", "text_b")
    max_length = "greatest(length(text_a), length(text_b))"
    checks = [
        f"{max_length} <= allowed",
        f"(alike0 AND {within_substitution_bound('core_a', 'core_b')})",
        f"(alike1 AND {within_substitution_bound('reverse(core_a)', 'reverse(core_b)')})",
        f"({' AND '.join(prefilters)} AND (({segment_check}) OR {exact_check}))",
    ]
    suffix_length = count_common_prefix("reverse(a)", "reverse(b)")
    return (
        pairs.selectExpr(
            "class_a",
            "class_b",
            f"int(floor({max_length} * (1 - {min_similarity:.6f}BD))) AS allowed",
            "split(text_a, ' ') AS a",
            "split(text_b, ' ') AS b",
        )
        .selectExpr("*", f"{count_common_prefix('a', 'b')} AS head")
        .selectExpr(
            "*", f"least({suffix_length}, size(a) - head, size(b) - head) AS tail"
        )
        .selectExpr(
            "*",
            *(f"slice({x}, head + 1, size({x}) - head - tail) core_{x}" for x in "ab"),
        )
        .selectExpr(
            "*", *(f"array_join(core_{x} || array(''), ' ') AS text_{x}" for x in "ab")
        )
        .selectExpr("*", f"{trim} AS cut")
        .selectExpr("*", *slices)
        .selectExpr(
            "*", *(f"{shares_substring(n)} AS alike{n}" for n in range(len(starts)))
        )
        # Filter with a generator, since predicate pushdown would inline and recompute every step.
        .selectExpr(
            "class_a", f"explode_outer(if({' OR '.join(checks)}, array(class_b), NULL))"
        )
        .toDF("class_a", "class_b")
        .where("class_b IS NOT NULL")
    )


def _within_edit_distance_sql(a: str, b: str) -> str:
    """Build a SQL predicate that checks whether two columns are within `allowed` edits.

    `levenshtein` re-decodes UTF-8 for every cell of its distance matrix; the Commons Lang version
    bundled with Spark does not. That version counts UTF-16 code units, so it is only used for text
    without surrogate pairs.
    """
    return f"""if({a} || {b} RLIKE r'{_NON_BMP_PATTERN}',
        levenshtein({a}, {b}, allowed),
        int(java_method({_JAVA_LEVENSHTEIN}, {a}, {b}, allowed))) >= 0"""


def _anchored_edit_bound_sql() -> str:
    """Build SQL for an upper bound on the edit distance between `text_a` and `text_b`.

    Both texts are split at common anchor substrings, and the segment distances are summed.
    """
    anchor_position = f"locate(substr(text_a, at, {_PROBE_CHARS}), text_b, done.j)"
    segments = (
        "substr(text_a, done.i, at - done.i)",
        "substr(text_b, done.j, there - done.j)",
    )
    edits = (
        "zip_with(array({}), array({}), (x, y) -> if(x = y, 0, levenshtein(x, y)))[0]"
    )
    return f"""aggregate(
        sequence(1, length(text_a) + 1, {_SEGMENT_CHARS}),
        named_struct('i', 1, 'j', 1, 'edits', 0),
        (done, at) -> transform(array({anchor_position}), there -> if(
            there > 0 AND abs(there - at) <= allowed,
            named_struct('i', at, 'j', there, 'edits', done.edits + {edits.format(*segments)}),
            done))[0],
        done -> done.edits + levenshtein(substr(text_a, done.i), substr(text_b, done.j)))"""


def _drop_lines(documents: DataFrame, removed_lines: DataFrame) -> DataFrame:
    joined = nest_row(documents, doc=document_key()).join(removed_lines, "doc", "left")
    kept_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    deduped_text = F.array_join(F.expr(kept_lines), "\n")
    return unnest_row(
        joined.withColumn(
            "lines", F.when(F.isnotnull("removed"), F.split("row.text", "\n"))
        ),
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduped_text),
        removed_lines=F.expr("coalesce(removed, array())"),
    )
