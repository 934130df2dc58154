"""Helpers for processing text with NumPy in bounded-size batches and for keying documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null document join key that sorts by `doc_id`, nulls last.

    Rows share a key only if both their id and text match.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(
        sort_id.alias("id"), F.xxhash64(utf8(), F.isnull("doc_id")).alias("digest")
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct and add `columns`, replacing any fields with the same name."""
    results = df.select(
        "row", F.struct(*(c.alias(n) for n, c in columns.items())).alias("new")
    )
    names = df.schema["row"].dataType.names
    # Spark column names are case-insensitive.
    sources = {
        name.lower() if name.lower() in columns else name: "row" for name in names
    }
    sources |= dict.fromkeys(columns, "new")
    return results.select(
        *(results[struct][name].alias(name) for name, struct in sources.items())
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps an array of `utf8` texts to one value per text.

    To bound memory use, each call receives about `slice_bytes` of input. Texts are never split.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in batch_slices(flatten(texts)[1], slice_bytes):
                yield func(texts[rows])

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totalling at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets of its values."""
    _, offset_buffer, data = values.buffers()
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of `values`, split at `offsets` (in elements)."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode `utf8` texts to Python strings. Invalid bytes become replacement characters."""
    return [
        text.decode("utf-8", "replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length `columns` starts a new run of values."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)
