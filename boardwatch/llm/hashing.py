"""Vectorised 64-bit hashing of words and n-grams over batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


class Words(NamedTuple):
    """Word spans and hashes for a batch of texts. Text i has words `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def splitmix64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each `stream` is independent."""
    mixed = values + np.uint64(_BASE * (stream + 1) % (1 << 64))
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each span of unsigned `symbols`, in constant time per span."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * _powers(_BASE, len(symbols)), out=sums[1:])
    return splitmix64(
        (sums[ends] - sums[starts]) * _powers(_INVERSE, len(sums))[starts]
    )


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` symbols."""
    count = max(len(symbols) - length + 1, 0)
    return span_hashes(symbols, slice(0, count), slice(length, length + count))


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Only the upper 32 bits are compared; the lower 32 bits are used to store the index.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & _LOW_32_MASK).view(np.int64)


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = NOT_SPACE
) -> Words:
    """Split each text into words using the `is_word_byte` lookup table, and hash them."""
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    )


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    n_computed = 1
    while n_computed < count:
        block = powers[n_computed : 2 * n_computed]
        np.multiply(
            powers[: len(block)], np.uint64(pow(base, n_computed, 1 << 64)), out=block
        )
        n_computed *= 2
    return powers
