"""Find repeated substrings in a bounded set of strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed in increasing order of prefix length, by
breadth-first backward extension of suffix intervals. See Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013). The
search stops at the minimum match length: adjacent suffixes still tied by then share a full window.
"""

from __future__ import annotations

import numpy as np

from boardwatch.llm.texts import concat_ranges, run_starts

_END, _SEPARATOR, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of repeated `window_size`-byte windows.

    String i is `data[offsets[i]:offsets[i + 1]]` and represents `counts[i]` identical strings.
    """
    symbols = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols[-1] = _END
    starts = offsets[:-1] + np.arange(len(counts))
    sizes = np.diff(offsets)
    suffix_array = sort_suffixes(symbols, window_size)
    shares_window = (
        compute_lcp_array(symbols[suffix_array - 1], window_size) == window_size
    )
    is_repeated = np.repeat(counts > 1, sizes + 1)
    is_repeated[suffix_array[shares_window[:-1] | shares_window[1:]]] = True
    tail_sizes = np.minimum(sizes + 1, window_size)
    is_repeated[concat_ranges(starts + sizes + 1 - tail_sizes, tail_sizes)] = False
    bounds = np.flatnonzero(np.diff(is_repeated, prepend=False))
    string_idx = np.searchsorted(starts, bounds[::2], "right") - 1
    return (
        string_idx,
        bounds[::2] - starts[string_idx],
        bounds[1::2] - starts[string_idx] + window_size - 1,
    )


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first `depth` symbols, using prefix doubling.

    The last symbol must be unique. This partial sort suffices for backward extension up to `depth`.
    """
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    positions = suffixes = np.arange(size)
    prefix_len = _SYMBOLS_PER_KEY
    while True:
        # After the first pass the keys are nearly sorted, which favors the stable merge sort.
        sort_idx = np.argsort(
            keys, kind="quicksort" if prefix_len == _SYMBOLS_PER_KEY else "stable"
        )
        suffix_array[positions] = suffixes = suffixes.take(sort_idx)
        group_starts = run_starts(keys.take(sort_idx))
        group_sizes = np.diff(group_starts, append=len(keys))
        rank[suffixes] = ranks = np.repeat(positions.take(group_starts), group_sizes)
        tied_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        if prefix_len >= depth or not len(tied_idx):
            return suffix_array
        positions = positions.take(tied_idx)
        suffixes = suffixes.take(tied_idx)
        keys = ranks.take(tied_idx) << 32 | rank.take(suffixes + prefix_len)
        prefix_len *= 2


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent sorted suffixes, capped at `max_length`.

    Entry i compares suffixes i - 1 and i, so the first and last entries are -1. An interval is
    extended further only if the entry at its end was still unset, leaving one interval per entry.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_length, np.int32)
    lcp[[0, -1]] = -1
    lows, highs = np.array([0]), np.array([len(bwt)])
    for length in range(max_length):
        lows, highs = index.extend_backwards(lows, highs)
        unset_idx = np.flatnonzero(lcp.take(highs) == max_length)
        if not len(unset_idx):
            break
        lows = lows.take(unset_idx)
        highs = highs.take(unset_idx)
        lcp[highs] = length
    return lcp


class _RunLengthIndex:
    """An index over a run-length encoded BWT, which has few runs for repetitive text."""

    def __init__(self, bwt: np.ndarray):
        starts = run_starts(bwt)
        run_lengths = np.diff(starts, append=len(bwt))
        self._bounds = np.append(starts, len(bwt))
        self._run_at = np.repeat(np.arange(len(starts), dtype=np.int32), run_lengths)
        self._symbols = bwt[starts]
        sort_idx = np.argsort(self._symbols, kind="stable")
        self._sorted_keys = self._symbols[sort_idx].astype(np.int64) << 32 | sort_idx
        self._sorted_rows = np.cumsum(run_lengths[sort_idx]) - run_lengths[sort_idx]
        # LF mapping: a row plus its run's shift gives the row of the suffix one symbol earlier.
        self._shifts = np.empty(len(starts), np.int32)
        self._shifts[sort_idx] = self._sorted_rows - starts[sort_idx]
        same_symbol_idx = np.flatnonzero(np.diff(self._sorted_keys >> 32) == 0)
        self._next_alike = np.full(len(starts), len(starts), np.int32)
        self._next_alike[sort_idx[same_symbol_idx]] = sort_idx[same_symbol_idx + 1]
        self._previous_alike = np.full(len(starts), -1, np.int32)
        self._previous_alike[sort_idx[same_symbol_idx + 1]] = sort_idx[same_symbol_idx]

    def extend_backwards(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the row interval of each substring w to those of all extensions cw that occur."""
        first_run = self._run_at.take(lows)
        last_run = self._run_at.take(highs - 1)
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_idx = np.repeat(np.arange(len(lows)), counts)
        last_per_symbol = np.flatnonzero(
            self._next_alike.take(runs) > last_run.take(interval_idx)
        )
        runs = runs.take(last_per_symbol)
        interval_idx = interval_idx.take(last_per_symbol)
        shifts = self._shifts.take(runs)
        first_run = first_run.take(interval_idx)
        new_lows = np.maximum(self._bounds.take(runs), lows.take(interval_idx)) + shifts
        new_highs = (
            np.minimum(self._bounds.take(runs + 1), highs.take(interval_idx)) + shifts
        )
        multi_run_idx = np.flatnonzero(self._previous_alike.take(runs) >= first_run)
        keys = self._symbols.take(runs.take(multi_run_idx)).astype(
            np.int64
        ) << 32 | first_run.take(multi_run_idx)
        new_lows[multi_run_idx] = self._sorted_rows.take(
            np.searchsorted(self._sorted_keys, keys)
        )
        return new_lows, new_highs
