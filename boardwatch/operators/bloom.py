"""A distributed Bloom filter, stored as a table so that it scales with the number of keys.

The filter is split into blocks of eight 64-bit words, one row each. A key hashes to one block
and sets one bit in each word, so building is an aggregation and probing is an equi-join. At 20 bits
per key, the false positive rate is about 3 in 10,000. See Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters" (2007).

A full filter gets a new layer of at least twice the size, so the false positive rate grows only
logarithmically with the number of keys. See Almeida et al., "Scalable Bloom filters" (2007).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwatch.sources.workspace import save_and_count

BITS_PER_KEY = 20
# Caps a broadcast filter at 20 MB. Extra keys are still added but raise the false positive rate.
MAX_BROADCAST_CAPACITY = 8_000_000
_WORD_INDICES = range(8)


class _Layer(NamedTuple):
    """A filter layer, identified by its `capacity`. `keys` is the number of keys inserted."""

    capacity: int
    keys: int

    @property
    def blocks(self) -> int:
        return self.capacity * BITS_PER_KEY // (64 * len(_WORD_INDICES)) + 1


def build_bloom_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter on the `key` column, which has about `capacity` distinct values."""
    layer = _Layer(capacity, capacity)
    return _merge_bits(_key_bits(df, key, layer), layer)


def extend_bloom_filter(bloom_filter: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Add any number of keys to a filter. Adding an existing key is a no-op."""
    new_keys, count = save_and_count(
        filter_definitely_absent(df.select(key).distinct(), key, bloom_filter)
    )
    if not count:
        return bloom_filter
    largest_layer = max(_collect_layers(bloom_filter), default=_Layer(0, 0))
    if largest_layer.keys + count <= largest_layer.capacity:
        layer = largest_layer._replace(keys=largest_layer.keys + count)
    else:
        layer = _Layer(2 * max(largest_layer.capacity, count), count)
    in_layer = F.col("capacity") == layer.capacity
    bits = (
        bloom_filter.where(in_layer)
        .drop(*layer._fields)
        .union(_key_bits(new_keys, key, layer))
    )
    return bloom_filter.where(~in_layer).unionByName(_merge_bits(bits, layer))


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    for layer in _collect_layers(bloom_filter):
        blocks = bloom_filter.where(F.col("capacity") == layer.capacity).drop(
            *layer._fields
        )
        probed = _hashed(df, key, layer.blocks).join(blocks, "block", "left")
        df = probed.where(_any_bit_unset()).select(*df.columns)
    return df


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows, without shuffling them, into possible matches for `keys_df` and the rest.

    `keys_df` has one column with the same type as `key`. The first result contains every match plus
    a few false positives, and rows with equal keys stay together. Each result rescans `df`.
    """
    keys, count = save_and_count(keys_df.toDF("_key"))
    layer = _Layer(min(count, MAX_BROADCAST_CAPACITY), count)
    blocks = F.broadcast(
        build_bloom_filter(keys, "_key", layer.capacity).drop(*layer._fields)
    )
    hashed = _hashed(df.withColumn("_key", key), "_key", layer.blocks)
    probed = hashed.join(blocks, "block", "left")
    is_absent = _any_bit_unset()
    return probed.where(~is_absent).select(*df.columns), probed.where(is_absent).select(
        *df.columns
    )


def _collect_layers(bloom_filter: DataFrame) -> list[_Layer]:
    return [
        _Layer(*row)
        for row in bloom_filter.select(*_Layer._fields).distinct().collect()
    ]


def _key_bits(df: DataFrame, key: str, layer: _Layer) -> DataFrame:
    words = (f"{_bit_mask_sql(word)} AS word_{word}" for word in _WORD_INDICES)
    return _hashed(df, key, layer.blocks).selectExpr("block", *words)


def _merge_bits(bits: DataFrame, layer: _Layer) -> DataFrame:
    words = (F.bit_or(f"word_{word}").alias(f"word_{word}") for word in _WORD_INDICES)
    layer_columns = {
        name: F.lit(value).cast("long") for name, value in layer._asdict().items()
    }
    return bits.groupBy("block").agg(*words).withColumns(layer_columns)


def _hashed(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(`{key}`), {n_blocks}L) AS block",
        f"xxhash64('bits', `{key}`) AS _bits",
    )


def _any_bit_unset() -> Column:
    return F.expr(
        " OR ".join(
            f"(coalesce(word_{w}, 0) & {_bit_mask_sql(w)}) = 0" for w in _WORD_INDICES
        )
    )


def _bit_mask_sql(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(_bits, {6 * word}) & 63 AS INT))"
