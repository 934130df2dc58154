"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

For each sequence, a subset-sum table over the remaining lengths finds the combination with the
least slack, which is then removed (Gupta and Ho, 1999). Each sequence is seeded with the longest
remaining piece, so short pieces stay available to fill the gaps that long ones leave (Fleszar and
Hindi, 2002).

Pieces of equal length are interchangeable, so the plan is built from a length histogram whose size
depends only on the capacity. Each combination is repeated as often as the remaining counts allow.
The whole corpus is packed as a single problem, and a join assigns each piece to its slot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwatch.llm.texts import (
    binary_array,
    sizes_to_offsets,
    nest_row,
    concat_ranges,
    text_udf,
    utf8,
)
from boardwatch.llm.tokenizing import ID_TYPE, SLICE_BYTES, broadcast_encoder
from boardwatch.sources.workspace import save, limit_arrow_batch_bytes

_NUM_SALTS = 1024
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("size", "first_rank", "end_rank", "each", "first_sequence", "at"), pa.int64()
    )
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit integers).
    A null or empty text yields one piece containing only `end_id`. Every row yields its own pieces,
    even if its id is null or duplicated.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts, end_id)
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * concat_ranges(
            np.zeros_like(counts), counts
        )
        pieces = binary_array(ids, np.append(starts, len(ids)))
        return pa.ListArray.from_arrays(sizes_to_offsets(counts), pieces)

    pieces = text_udf(chunk_texts, "array<binary>", SLICE_BYTES)(utf8())
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Every `length` must be between 1 and `capacity`. Other columns pass through one shuffle.
    The output is deterministic regardless of how the input is partitioned.
    """
    # Tokenization runs here. Halving the limit keeps a batch in one slice, including its last text.
    with limit_arrow_batch_bytes(pieces.sparkSession, SLICE_BYTES // 2):
        pieces = save(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = pa.Table.from_pylist(
        list(_slots(plan_sequences(histogram, capacity))), _SLOT_SCHEMA
    )
    join_condition = F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(pieces.sparkSession.createDataFrame(slots)), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "at + (rank - first_rank) % each * size AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence, with its `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, sequence count) pairs until the histogram is exhausted."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining = [histogram.get(length, 0) for length in range(capacity + 1)]
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            remaining[longest] -= 1
            combination = solve_subset_sum(remaining, capacity - longest) + Counter(
                [longest]
            )
            remaining[longest] += 1
            repeats = min(
                remaining[length] // count for length, count in combination.items()
            )
            for length, count in combination.items():
                remaining[length] -= count * repeats
            yield combination, repeats


def solve_subset_sum(length_counts: list[int], max_sum: int) -> Counter:
    """Choose the lengths from `length_counts` with the largest sum not exceeding `max_sum`.

    Bit s of `reachable` is set once some subset sums to s. Lengths are added in descending order,
    and the search stops at the first exact fit, which saves short pieces for later sequences.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    steps = []
    for length in range(max_sum, 0, -1):
        for _ in range(length_counts[length]):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    combination = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[dict[str, int]]:
    """Yield one row per combination and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for combination, repeats in plan:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (length, first_rank, next_rank[length], count, sequence_id, offset),
                )
            )
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to spread each length across tasks."""
    hashable_cols = (
        F.col("row")[name]
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    )
    salted = nest_row(pieces, length=F.col("length")).withColumn(
        "draw", F.xxhash64(*hashable_cols)
    )
    salted = salted.withColumn("salt", F.pmod("draw", F.lit(_NUM_SALTS)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("draw")) - 1
    )
    return (
        salted.withColumn("in_group", local_rank)
        .join(group_offsets, ["length", "salt"])
        .selectExpr("row", "length", "earlier + in_group AS rank")
    )
