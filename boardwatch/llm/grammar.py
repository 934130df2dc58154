"""Re-Pair compression of a sequence of token ids, with random access.

Frequent adjacent pairs are repeatedly replaced by new symbols; see Larsson and Moffat, "Off-line
dictionary-based compression" (2000). To allow vectorisation, each round replaces all pairs that are
nearly as frequent as the most frequent one. Where two overlap, the more frequent takes priority.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from boardwatch.llm.texts import sizes_to_offsets, run_starts

# A rule takes as much storage as four symbols, so it must replace more than four pairs.
_MIN_COUNT = 5
_FREQUENCY_RATIO = 8
_MIN_GAIN = 0.01
_MARK_INTERVAL = 1024
# Intermediate arrays of this length fit in the CPU cache.
_PAIRS_PER_BLOCK = 1 << 15
_UNRANKED = np.iinfo(np.int32).max


class Grammar(NamedTuple):
    """Symbols below `terminals` are token ids. Symbol `terminals + i` expands to `rules[i]`.

    `lengths[i]` is the number of ids that rule i expands to, and `marks[j]` is the number of ids
    before symbol `j * _MARK_INTERVAL` of the `sequence`.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in `[start, end)`, expanding only rules that overlap that range."""
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, end)
        sizes = np.concatenate((np.ones(self.terminals, np.int64), self.lengths))
        symbols = self.sequence[first * _MARK_INTERVAL : last * _MARK_INTERVAL]
        offsets = sizes_to_offsets(sizes.take(symbols))[:-1] + (
            int(self.marks[first]) - start
        )
        ids = np.empty(end - start, "<u4")
        partial = len(symbols) and (
            offsets[0] < 0 or offsets[-1] + sizes[symbols[-1]] > len(ids)
        )
        while len(symbols) and len(ids):
            if partial:
                in_range = np.flatnonzero(
                    (offsets < len(ids)) & (offsets + sizes.take(symbols) > 0)
                )
                symbols = symbols.take(in_range)
                offsets = offsets.take(in_range)
            # Nonterminals are placeholders that later iterations overwrite with token ids.
            ids.put(offsets, symbols, mode="clip")
            nonterminals = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminals) - self.terminals, axis=0
            ).T
            offsets = offsets.take(nonterminals)
            symbols = np.concatenate((left, right))
            offsets = np.concatenate((offsets, offsets + sizes.take(left)))
        return ids


def symbol_type(n_terminals: int) -> np.dtype:
    """Return uint16 if that leaves room for a few thousand rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals <= 60_000 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Compress non-empty `ids` into a grammar, until symbols run out or the gain is too small."""
    n_terminals = int(ids.max()) + 1
    sequence = ids.astype(symbol_type(n_terminals))
    rules = np.empty((0, 2), sequence.dtype)
    sizes = np.ones(n_terminals, "<u4")
    threshold = len(ids)
    while (n_free := np.iinfo(sequence.dtype).max + 1 - len(sizes)) and len(
        sequence
    ) > _MIN_COUNT:
        positions, ranks, threshold = _rank_pairs(sequence, n_free, threshold)
        positions, ranks = _drop_overlapping_pairs(positions, ranks)
        is_repeated = np.bincount(ranks) > 1
        to_replace = np.flatnonzero(is_repeated.take(ranks))
        positions = positions.take(to_replace)
        ranks = ranks.take(to_replace)
        rule_ids = (np.cumsum(is_repeated) - 1).take(ranks)
        rule_positions = np.empty(is_repeated.sum(), np.int64)
        rule_positions[rule_ids] = positions
        pairs = np.column_stack(
            (sequence[rule_positions], sequence[rule_positions + 1])
        )
        sequence[positions] = len(sizes) + rule_ids
        keep = np.ones(len(sequence), bool)
        keep[1:][positions] = False
        sequence = np.concatenate(
            [sequence[block].compress(keep[block]) for block in _block_slices(keep)]
        )
        rules = np.concatenate((rules, pairs))
        sizes = np.concatenate((sizes, sizes[pairs[:, 0]] + sizes[pairs[:, 1]]))
        if not len(positions) or (
            threshold == _MIN_COUNT and len(positions) < _MIN_GAIN * len(sequence)
        ):
            break
    marks = sizes_to_offsets(sizes.take(sequence))[:-1:_MARK_INTERVAL].astype("<u4")
    return Grammar(n_terminals, rules, sizes[n_terminals:], sequence, marks)


def _block_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(i, i + _PAIRS_PER_BLOCK) for i in range(0, len(values), _PAIRS_PER_BLOCK)
    ]


def _rank_pairs(
    sequence: np.ndarray, max_rules: int, prev_threshold: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the positions and ranks of this round's pairs, and the frequency threshold used.

    The threshold decreases every round, so that a few long runs cannot starve all other pairs.
    """
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    pairs <<= 8 * sequence.itemsize
    pairs |= sequence[1:]
    ordered = np.sort(pairs)
    # Dropping the first few occurrences of each pair leaves a much shorter array to count.
    repeats = ordered[_MIN_COUNT - 1 :][
        ordered[_MIN_COUNT - 1 :] == ordered[: 1 - _MIN_COUNT]
    ]
    starts = run_starts(repeats)
    counts = np.diff(starts, append=len(repeats)) + _MIN_COUNT - 1
    threshold = max(
        _MIN_COUNT, min(counts.max(initial=0) // _FREQUENCY_RATIO, prev_threshold // 4)
    )
    frequent = np.flatnonzero(counts >= threshold)
    selected = frequent[np.argsort(-counts[frequent], kind="stable")[:max_rules]]
    return *_lookup_ranks(pairs, repeats[starts[selected]]), threshold


def _lookup_ranks(
    pairs: np.ndarray, ranked_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up pair ranks in a hash table. A collision defers the rarer pair to a later round."""
    bits = len(ranked_pairs).bit_length() + 4
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - 8 * pairs.itemsize))

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * multiplier >> (8 * pairs.itemsize - bits)).astype(np.intp)

    keys = np.zeros(1 << bits, pairs.dtype)
    ranks = np.zeros(1 << bits, np.int32)
    # Empty slots hold a key that hashes to a different slot, so they never match.
    keys[0] = 1
    used_slots, best_ranks = np.unique(hash_to_slots(ranked_pairs), return_index=True)
    keys[used_slots], ranks[used_slots] = ranked_pairs[best_ranks], best_ranks
    hits = [
        keys.take(hash_to_slots(pairs[block])) == pairs[block]
        for block in _block_slices(pairs)
    ]
    positions = np.flatnonzero(np.concatenate(hits))
    return positions, ranks.take(hash_to_slots(pairs.take(positions)))


def _drop_overlapping_pairs(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that outrank all overlapping pairs. In runs of equal pairs, drop every second."""
    disjoint = np.diff(positions) > 1
    in_run = np.flatnonzero(~disjoint & (ranks[1:] == ranks[:-1])) + 1
    starts = run_starts(in_run - np.arange(len(in_run)))
    first_repeats = np.repeat(in_run[starts], np.diff(starts, append=len(in_run)))
    ranks = ranks.copy()
    ranks[in_run[(in_run - first_repeats) % 2 == 0]] = _UNRANKED
    keep = ranks != _UNRANKED
    keep[1:] &= disjoint | (ranks[1:] < ranks[:-1])
    keep[:-1] &= disjoint | (ranks[:-1] < ranks[1:])
    selected = np.flatnonzero(keep)
    return positions.take(selected), ranks.take(selected)
