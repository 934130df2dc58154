"""BagMinHash signatures for bags (multisets) of word shingles.

Each shingle seeds a Poisson process over time and weight, and each point maps to one signature
component. A bag includes the points whose weight is below the shingle's count, and each component
keeps its earliest point. The probability that two bags match in a component then equals their
weighted Jaccard similarity. See Ertl, "BagMinHash - minwise hashing algorithm for weighted sets"
(KDD 2018).

The process is generated top-down over a binary tree of weight ranges. At each split, one child
inherits the parent's first point and the other samples a new one. Ranges above the count and points
past the time horizon are pruned. The discrete weights are the integers, so counts are not rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boardwatch.llm.hashing import splitmix64, span_hashes, split_words
from boardwatch.llm.texts import (
    sizes_to_offsets,
    decode_texts,
    flatten,
    parent_indices,
    concat_ranges,
    run_starts,
)

_MAX_WEIGHT = (1 << 31) - 1
_TIME, _SIDE, _LOWER, _UPPER, _COMPONENT = range(5)


class ShingleBags(NamedTuple):
    """Flattened bags: bag i's sorted `shingles` and `counts` are at `offsets[i]:offsets[i + 1]`."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count the lowercased word shingles of each text.

    A text with fewer than `shingle_size` words, including an empty one, produces a single shingle.
    """
    lowercased = pa.array(
        [text.lower().encode() for text in decode_texts(texts)], pa.binary()
    )
    words = split_words(*flatten(lowercased))
    sizes = np.maximum(np.diff(words.offsets) - shingle_size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], sizes)
    offsets = sizes_to_offsets(sizes)
    ends = np.minimum(starts + shingle_size, np.repeat(words.offsets[1:], sizes))
    shingles = span_hashes(words.hashes, starts, ends)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    unique_idx = run_starts(parent_indices(offsets), shingles)
    counts = np.diff(unique_idx, append=len(shingles))
    return ShingleBags(
        shingles[unique_idx], counts, np.searchsorted(unique_idx, offsets)
    )


def weighted_jaccard(bags: ShingleBags, left_idx: int, right_idx: int) -> float:
    """Return the weighted Jaccard similarity of two bags: sum(min counts) / sum(max counts)."""
    a, b = (
        slice(*bags.offsets[bag_idx : bag_idx + 2]) for bag_idx in (left_idx, right_idx)
    )
    match_idx = b.start + np.searchsorted(bags.shingles[b][:-1], bags.shingles[a])
    in_both = bags.shingles[a] == bags.shingles[match_idx]
    intersection = np.minimum(bags.counts[a], bags.counts[match_idx])[in_both].sum()
    return intersection / (bags.counts[a].sum() + bags.counts[b].sum() - intersection)


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute one signature of `num_hashes` components per bag.

    Points are generated up to a time horizon that is likely to fill every component. Bags with
    empty components are retried with a larger horizon, so the estimate does not affect the result.
    """
    bag_idx = parent_indices(bags.offsets)
    horizons = (
        num_hashes
        * (np.log(num_hashes) + 2)
        / np.add.reduceat(bags.counts, bags.offsets[:-1])
    )
    min_times = np.full(len(horizons) * num_hashes, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    pending = np.arange(len(bag_idx))
    while len(pending):
        pending_bags = bag_idx[pending]
        points = _generate_points(
            bags.shingles[pending], bags.counts[pending], horizons[pending_bags]
        )
        for shingle_idx, times, point_ids in points:
            component = splitmix64(point_ids, _COMPONENT) % np.uint64(num_hashes)
            flat_idx = pending_bags[shingle_idx] * num_hashes + component.view(np.int64)
            np.minimum.at(min_times, flat_idx, times)
            min_idx = np.flatnonzero(min_times[flat_idx] == times)
            signatures[flat_idx[min_idx]] = point_ids[min_idx]
        pending = np.flatnonzero(
            np.isinf(min_times).reshape(-1, num_hashes).any(axis=1)[bag_idx]
        )
        horizons *= 1.5
    return signatures.reshape(-1, num_hashes)


class _PoissonProcesses(NamedTuple):
    """Parallel arrays with the shingle index, seed and first arrival time of each weight range."""

    shingle: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field.take(indices) for field in self))


def _generate_points(
    shingles: np.ndarray, counts: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingle indices, times and IDs of points below `counts` and within `horizons`."""
    leaves = _PoissonProcesses(
        *map(np.concatenate, zip(*_split_to_unit_ranges(shingles, counts, horizons)))
    )
    yield leaves.shingle, leaves.time, leaves.seed
    num_sampled = 1
    while len(leaves.shingle):
        batch_size = (num_sampled + 1) // 2
        point_ids = (
            leaves.seed
            + np.arange(num_sampled, num_sampled + batch_size, dtype=np.uint64)[:, None]
        )
        times = leaves.time + np.cumsum(_exponential(point_ids), axis=0)
        in_horizon = times <= horizons[leaves.shingle]
        yield leaves.shingle[in_horizon.nonzero()[1]], times[in_horizon], point_ids[
            in_horizon
        ]
        leaves = leaves._replace(time=times[-1]).where(in_horizon[-1])
        num_sampled += batch_size


def _split_to_unit_ranges(
    shingles: np.ndarray, counts: np.ndarray, horizons: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Split weight ranges breadth-first to unit width, pruning by `counts` and `horizons`.

    The tree is deliberately unbalanced, so that the common small counts are near the root.
    """
    level = _PoissonProcesses(
        np.arange(len(shingles)), shingles, _exponential(shingles) / _MAX_WEIGHT
    )
    low = np.zeros(len(shingles), np.int64)
    high = np.full(len(shingles), _MAX_WEIGHT)
    while len(low):
        split = np.minimum(2 * low + 1, (low + high) >> 1)
        in_lower = _uniform(level.seed, _SIDE) * (high - low) < split - low
        upper_idx = np.flatnonzero(split < counts[level.shingle])
        shingle_idx = np.concatenate((level.shingle, level.shingle[upper_idx]))
        seed = np.concatenate(
            (splitmix64(level.seed, _LOWER), splitmix64(level.seed[upper_idx], _UPPER))
        )
        low = np.concatenate((low, split[upper_idx]))
        high = np.concatenate((split, high[upper_idx]))
        needs_resample = np.concatenate((~in_lower, in_lower[upper_idx]))
        time = np.concatenate((level.time, level.time[upper_idx]))
        children = _PoissonProcesses(
            shingle_idx, seed, time + needs_resample * _exponential(seed) / (high - low)
        )
        in_horizon = children.time <= horizons[shingle_idx]
        is_leaf = high - low == 1
        yield children.where(in_horizon & is_leaf)
        needs_split = in_horizon & ~is_leaf
        level = children.where(needs_split)
        low = low[needs_split]
        high = high[needs_split]


def _uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    return (
        (splitmix64(seeds, stream) >> np.uint64(12)).view(np.int64) + 0.5
    ) * 2.0**-52


def _exponential(seeds: np.ndarray) -> np.ndarray:
    return -np.log(_uniform(seeds, _TIME))
