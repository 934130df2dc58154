"""Remove every long byte string that occurs more than once in a corpus.

Duplicates are found using the Burrows-Wheeler transforms of bounded-size shards. Exact results
require all occurrences of a window to be in one shard, so windows are partitioned by content:

1. A window's anchor is its minimum n-gram hash (minimizer). Equal windows have equal anchors, so a
   window whose anchor occurs only once cannot be a duplicate and is dropped before the shuffle.
2. An anchor's route (partition key) is the smallest id of any text block containing it. Adjacent
   windows of a duplicate usually share a route and are shuffled as one segment (`stretch`).
   Identical segments are deduplicated and carry a count.
3. An oversized route, e.g. from thousands of near-duplicates, is repartitioned by longer anchors,
   and finally by whole windows. At that point all its content comes from one short text block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.burrows_wheeler import find_repeated_windows
from boardwatch.llm.hashing import ngram_hashes, sliding_argmin
from boardwatch.llm.texts import (
    SLICE_BYTES,
    binary_array,
    sizes_to_offsets,
    nest_row,
    flatten,
    parent_indices,
    concat_ranges,
    run_starts,
    batch_slices,
    text_udf,
    unnest_row,
    utf8,
)
from boardwatch.operators.joins import broadcast_if_small, prefilter_by_key
from boardwatch.sources.workspace import save, save_and_count

# A route larger than this multiple of the average shard size is repartitioned.
_HOT_ROUTE_SHARDS = 4


class _RoutingLevel(NamedTuple):
    """Routing granularity: `gram` bytes per anchor and `block` windows per route."""

    gram: int
    block: int


def remove_repeats(
    documents: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Add `repeated_spans`, the maximal byte ranges to remove, and `kept`, the bytes that remain.

    A byte is removed if it is in a window of `min_length` UTF-8 bytes that also occurs elsewhere,
    in the same text or another. All occurrences are removed, including those in duplicate rows.
    Removal may split a character, so `kept` is binary; `make_valid_utf8` converts it to text. Null
    is treated as empty, and only the `text` column is read.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select(utf8().alias("data")).where(F.length("data") >= min_length)
    pieces = texts.select(
        _digest(F.col("data")).alias("piece"), "data", F.lit(1).alias("copies")
    )
    levels = [
        _RoutingLevel(gram=min_length // 3 + 1, block=10 * min_length),
        _RoutingLevel(gram=min_length - min_length // 12, block=min_length // 8 + 1),
        _RoutingLevel(gram=min_length, block=min_length // 8 + 1),
    ]
    repeats, repeat_count = save_and_count(
        _find_repeats(pieces, min_length, shard_bytes, levels)
    )
    spans = repeats.groupBy("piece").agg(
        F.array_sort(F.collect_list("start")).alias("starts"),
        F.array_sort(F.collect_list("end")).alias("ends"),
    )
    merged = spans.selectExpr(
        "piece",
        "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS starts",
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1]) AS ends",
    )
    nested = nest_row(documents, piece=_digest(utf8()))
    starts, ends = (
        F.coalesce(name, F.array().cast("array<long>")) for name in ("starts", "ends")
    )
    data = utf8("row.text")
    gaps = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.length(data).cast("long")),
        lambda start, end: data.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return unnest_row(
        nested.join(
            broadcast_if_small(merged, repeat_count, row_bytes=100), "piece", "left"
        ),
        repeated_spans=F.arrays_zip(starts.alias("start"), ends.alias("end")),
        kept=F.array_join(gaps.cast("array<string>"), "").cast("binary"),
    )


def _digest(data: Column) -> Column:
    return F.unhex(F.md5(data))


def _find_repeats(
    pieces: DataFrame, length: int, shard_bytes: int, levels: Sequence[_RoutingLevel]
) -> DataFrame:
    """Return byte ranges (`piece`, `start`, `end`) for all runs of repeated windows in `pieces`."""
    level, *finer_levels = levels
    segments = save(_split_candidate_segments(pieces, length, level))
    unique_segments = segments.groupBy("route", F.col("stretch").alias("piece")).agg(
        F.any_value("data").alias("data"), F.sum("copies").alias("copies")
    )
    segment_sizes = segments.select("route", "stretch", "size").distinct()
    route_sizes = save(segment_sizes.groupBy("route").agg(F.sum("size").alias("load")))
    is_hot = (F.col("load") > _HOT_ROUTE_SHARDS * shard_bytes) & F.lit(
        bool(finer_levels)
    )
    search_bytes_expr = F.sum(F.when(~is_hot, F.col("load")))
    n_hot, search_bytes = route_sizes.agg(F.count_if(is_hot), search_bytes_expr).first()
    hot_routes = broadcast_if_small(
        route_sizes.where(is_hot).select("route"), n_hot, row_bytes=16
    )
    shards = (search_bytes or 0) // shard_bytes + 1
    repeats = _search_shards(
        unique_segments.join(hot_routes, "route", "left_anti"), length, shards
    )
    if n_hot:
        hot_segments = save(
            unique_segments.join(hot_routes, "route", "left_semi").drop("route")
        )
        repeats = repeats.unionByName(
            _find_repeats(hot_segments, length, shard_bytes, finer_levels)
        )
    return segments.join(
        repeats.withColumnRenamed("piece", "stretch"), "stretch"
    ).selectExpr("piece", "offset + start AS start", "offset + end AS end")


def _split_candidate_segments(
    pieces: DataFrame, length: int, level: _RoutingLevel
) -> DataFrame:
    """Return runs of possibly repeated windows sharing a `route`, with their bytes and `offset`."""
    find_anchors = text_udf(
        lambda data: _find_anchors(data, length, level.gram),
        "array<struct<first int, windows int, anchor long, places int>>",
    )
    anchors = save(
        pieces.select("piece", "copies", find_anchors("data").alias("runs"))
    ).select("piece", "copies", F.inline("runs"))
    block_id = F.expr(f"shiftleft(xxhash64(piece), 24) | first DIV {level.block}")
    routes = save(
        anchors.groupBy("anchor")
        .agg(F.min(block_id).alias("route"), F.expr("sum(places * copies) AS places"))
        .where("places > 1")
        .drop("places")
    )
    routed_runs = save(
        anchors.join(routes, "anchor")
        .groupBy("piece")
        .agg(
            F.array_sort(F.collect_set(F.struct("first", "windows", "route"))).alias(
                "runs"
            )
        )
    )

    def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(flatten(batch["data"])[1], SLICE_BYTES):
                yield _merge_adjacent_runs(batch[rows], length, most=2 * level.block)

    return (
        prefilter_by_key(pieces, routed_runs, "piece")
        .groupBy("piece")
        .agg(F.any_value("data").alias("data"), F.sum("copies").alias("copies"))
        .join(routed_runs, "piece")
        .mapInArrow(
            to_segments,
            "piece binary, offset long, route long, data binary, copies long",
        )
        .withColumns({"stretch": _digest(F.col("data")), "size": F.length("data")})
    )


def _find_anchors(texts: pa.Array, length: int, gram: int) -> pa.Array:
    """Return each text's runs of windows sharing an anchor, with its occurrence count per run."""
    data, offsets = flatten(texts)
    window_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - length + 1, 0))
    blocks = [np.empty((3, 0), np.int64)]
    # Process windows in blocks to limit memory overhead on very long texts.
    for block_start in range(0, window_offsets[-1], SLICE_BYTES):
        block_offsets = window_offsets.clip(block_start, block_start + SLICE_BYTES)
        starts = concat_ranges(
            (offsets + block_offsets - window_offsets)[:-1], np.diff(block_offsets)
        )
        hashes = ngram_hashes(data[starts[0] : starts[-1] + length], gram)
        min_indices = sliding_argmin(hashes, length - gram + 1).take(starts - starts[0])
        changes = run_starts(min_indices)
        positions = min_indices[changes]
        blocks.append(
            [
                block_start + changes,
                starts[0] + positions,
                hashes[positions].view(np.int64),
            ]
        )
    minimizers = np.hstack(blocks)
    changes, _, anchor = minimizers[:, run_starts(minimizers[1])]
    text_indices = np.searchsorted(window_offsets, changes, "right") - 1
    runs = run_starts(text_indices, anchor)
    fields = {
        "first": (changes - window_offsets[text_indices])[runs].astype(np.int32),
        "windows": np.diff(changes[runs], append=window_offsets[-1]).astype(np.int32),
        "anchor": anchor[runs],
        "places": np.diff(runs, append=len(changes)).astype(np.int32),
    }
    entries = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(changes[runs], window_offsets), entries
    )


def _merge_adjacent_runs(
    pieces: pa.RecordBatch, length: int, most: int
) -> pa.RecordBatch:
    """Merge adjacent runs with the same route into segments of up to `most` windows.

    Only periodic text produces longer runs. Splitting them leaves few distinct segment lengths.
    """
    data, offsets = flatten(pieces["data"])
    first, windows, route = (
        field.to_numpy() for field in pieces["runs"].flatten().flatten()
    )
    piece_indices = parent_indices(
        sizes_to_offsets(pieces["runs"].value_lengths().to_numpy())
    )
    group_starts = run_starts(
        piece_indices, route, first - sizes_to_offsets(windows)[:-1]
    )
    windows = np.add.reduceat(windows, group_starts)
    segment_counts = -(-windows // most)
    window_offsets = most * concat_ranges(np.zeros_like(segment_counts), segment_counts)
    group_starts = np.repeat(group_starts, segment_counts)
    start = first[group_starts] + window_offsets
    sizes = (
        np.minimum(np.repeat(windows, segment_counts) - window_offsets, most)
        + length
        - 1
    )
    positions = offsets[piece_indices[group_starts]] + start
    content = np.concatenate(
        [data[pos : pos + size] for pos, size in zip(positions, sizes)]
    )
    return pa.record_batch(
        {
            "piece": pieces["piece"].take(piece_indices[group_starts]),
            "offset": start,
            "route": route[group_starts],
            "data": binary_array(content, sizes_to_offsets(sizes)),
            "copies": pieces["copies"].take(piece_indices[group_starts]),
        }
    )


def _search_shards(stretches: DataFrame, length: int, shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        data, offsets = flatten(shard["data"].combine_chunks())
        indices, start, end = find_repeated_windows(
            data, offsets, shard["copies"].to_numpy(), length
        )
        return pa.table(
            {"piece": shard["piece"].take(indices), "start": start, "end": end}
        )

    return (
        stretches.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(search_shard, "piece binary, start long, end long")
    )
