"""Store a corpus as a single stream of token ids, in shards compressed with Re-Pair.

A store consists of two Parquet tables, so Spark can commit it safely on any file system:

- `<path>/shards` has one row per shard: its document ids and lengths, and its `Grammar` arrays as
  little-endian bytes. A part is the sequence of shards written by one task, and `offset` is the
  shard's token offset within its part.
- `<path>/parts` has one row per part, with its token offset in the stream. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardwatch.llm.grammar import Grammar, compress, symbol_type
from boardwatch.llm.texts import (
    binary_array,
    sizes_to_offsets,
    document_key,
    flatten,
    batch_slices,
    utf8,
)
from boardwatch.llm.tokenizing import SLICE_BYTES, broadcast_encoder

_GRAMMAR_ARRAYS = ("rules", "lengths", "sequence", "marks")
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.int64(),
        **dict.fromkeys(_GRAMMAR_ARRAYS, pa.binary()),
    }
)
_DOCUMENTS_SCHEMA = "part int, doc_id long, offset long, n_tokens long, ids binary"
# Rows are large, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 1 << 21,
) -> None:
    """Write each text's token ids, followed by `end_id`, in `doc_id` order to a new `path`.

    A shard holds whole documents totalling about `shard_bytes` of text. Null text is treated as
    empty. Every row is stored, including duplicates. Null document ids sort last, and ties are
    broken by text hash.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for rows in batch_slices(
                flatten(batch["text"])[1], max(SLICE_BYTES, shard_bytes)
            ):
                ids, doc_offsets = get_encoder().encode(batch["text"][rows], end_id)
                for shard in _build_shards(batch[rows], ids, doc_offsets, shard_bytes):
                    shard |= {"part": TaskContext.get().partitionId(), "offset": offset}
                    yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
                    offset += shard["n_ids"]

    (
        documents.select("doc_id", document_key().alias("key"), utf8().alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key.id", "key.digest")
        .mapInArrow(to_shards, from_arrow_schema(_SHARD_SCHEMA))
        .write.options(**_WRITE_OPTIONS)
        .parquet(f"{path}/shards")
    )
    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_ids` is given, only the shards
    containing those documents are read, and only those documents are decompressed.
    """
    shards = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        shards = shards.where(
            (F.col("last_id") >= min(requested_ids, default=0))
            & (F.col("first_id") <= max(requested_ids, default=0))
            & F.arrays_overlap(
                "doc_ids", F.lit(sorted(requested_ids)).cast("array<long>")
            )
        )

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _expand_shard(
                    batch.slice(row, 1).to_pylist()[0], requested_ids
                )

    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    return (
        shards.mapInArrow(to_documents, _DOCUMENTS_SCHEMA)
        .join(F.broadcast(parts), "part")
        .selectExpr("doc_id", "part_start + offset AS start", "n_tokens", "ids")
    )


def _build_shards(
    documents: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, shard_bytes: int
) -> Iterator[dict]:
    for rows in batch_slices(flatten(documents["text"])[1], shard_bytes):
        bounds = offsets[rows.start : rows.stop + 1]
        sort_ids = documents["key"].field("id")[rows]
        grammar = compress(ids[bounds[0] : bounds[-1]])
        yield {
            "n_ids": bounds[-1] - bounds[0],
            "first_id": sort_ids[0].as_py(),
            "last_id": sort_ids[-1].as_py(),
            "doc_ids": documents["doc_id"][rows].to_pylist(),
            "doc_lengths": np.diff(bounds),
            "terminals": grammar.terminals,
            **{name: getattr(grammar, name).tobytes() for name in _GRAMMAR_ARRAYS},
        }


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _expand_shard(
    shard: dict, requested_ids: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    symbol_dtype = symbol_type(shard["terminals"])
    grammar = Grammar(
        shard["terminals"],
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
        np.frombuffer(shard["marks"], "<u4"),
    )
    doc_ids = shard["doc_ids"]
    offsets = sizes_to_offsets(shard["doc_lengths"])
    if requested_ids is None:
        doc_ranges = [(0, len(doc_ids))]
    else:
        doc_ranges = [
            (i, i + 1) for i, doc_id in enumerate(doc_ids) if doc_id in requested_ids
        ]
    for start, stop in doc_ranges:
        bounds = offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "part": np.full(stop - start, shard["part"], np.int32),
                "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
                "offset": shard["offset"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": binary_array(
                    grammar.expand(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
