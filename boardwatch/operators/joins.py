"""Equi-joins for keys that may be null, or may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 20_000
# Bounds the broadcast at 12 bytes a key. Any other key holds less than 1/MAX_HOT_KEYS of the rows,
# and is joined without salt.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)`, except that a null key matches a null key.

    Both sides are shuffled afresh, so adaptive execution can split a hot partition of either.
    """
    twins = {key: f"_right_{key}" for key in keys}
    same = F.expr(" AND ".join(f"`{key}` <=> `{twin}`" for key, twin in twins.items()))
    joined = left.join(right.withColumnsRenamed(twins), same, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, twin) for key, twin in twins.items()}
        )
    return joined.drop(*twins.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """A null-safe inner, left, semi or anti join that spreads the hot keys of `left` over tasks.

    The rows of each hot key are dealt into groups of about `rows_per_salt` by `spread_by`, a column
    that differs between them, and only that key's rows of `right` are repeated for each group.
    Unlike adaptive execution this depends on no setting. Counting the keys costs one more pass
    over `left`.
    """
    dealt, repeated = _salt(left, right, keys, spread_by, rows_per_salt, "_salt")
    return null_safe_join(dealt, repeated, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: tuple[str, str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """An inner `salted_join` for keys that may be hot on either side, or on both.

    Each side deals its hot keys by its own column of `spread_by`, so that no task joins more than
    about `rows_per_salt` rows of a key from either side.
    """
    right, left = _salt(right, left, keys, spread_by[1], rows_per_salt, "_lane")
    joined = salted_join(
        left, right, [*keys, "_lane"], spread_by[0], "inner", rows_per_salt
    )
    return joined.drop("_lane")


def broadcast_if_small(rows: DataFrame, count: int, row_bytes: int) -> DataFrame:
    """Mark `count` rows of at most `row_bytes` each for broadcast, if they fit."""
    return F.broadcast(rows) if count * row_bytes <= MAX_BROADCAST_BYTES else rows


def prefilter_by_key(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop, ahead of a join, the bulky `rows` whose `key` has a hash that no key of `wanted` has.

    If the hashes are few enough to broadcast, those rows are never shuffled. `wanted` is read
    twice, so it should be a stored table.
    """
    hashes = wanted.select(F.xxhash64(key).alias("_wanted"))
    hashes = broadcast_if_small(hashes, wanted.count(), row_bytes=16)
    return rows.join(hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def _salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the column `name`, which deals hot keys out on the left and repeats them on the right."""
    key_hash = F.xxhash64(*keys)
    hot = F.broadcast(
        left.groupBy(key_hash.alias("_hot"))
        .agg(F.expr(f"CAST(ceil(count(*) / {rows_per_salt}) AS INT) AS _salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
    )
    is_hot = key_hash == F.col("_hot")

    def with_salt(rows: DataFrame, salt: str) -> DataFrame:
        return rows.join(hot, is_hot, "left").select(
            *rows.columns, F.expr(f"{salt} AS {name}")
        )

    dealt = with_salt(left, f"pmod(hash(`{spread_by}`), coalesce(_salts, 1))")
    return dealt, with_salt(right, "explode(sequence(0, coalesce(_salts, 1) - 1))")
