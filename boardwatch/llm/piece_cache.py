"""Cache the token ids of text pieces in bounded memory, with vectorized lookups and inserts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardwatch.llm.hashing import span_hashes
from boardwatch.llm.texts import flatten

# Memory budget for an average entry.
_PIECE_BYTES = 12
_ID_BYTES = 20
_SLOTS = 3
_ENTRY_BYTES = _PIECE_BYTES + _ID_BYTES + 4 * (2 + _SLOTS)


class PieceCache:
    """A hash table limited to `max_bytes`, with lookup cost independent of the number of entries.

    When full, the cache evicts its newer half, since older entries tend to be more frequent words.
    Entry 0 is the sentinel for empty slots.
    """

    def __init__(self, max_bytes: int):
        max_entries = max_bytes // _ENTRY_BYTES
        self._slots = np.zeros(_SLOTS * max_entries, np.int32)
        self._pieces = _BinaryValueStore(max_entries, _PIECE_BYTES)
        self._ids = _BinaryValueStore(max_entries, _ID_BYTES)
        self._count = 1

    def look_up(
        self, pieces: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of `pieces`, which must be distinct, calling `tokenize` on misses."""
        slots = self._find(pieces)
        entries = self._slots.take(slots)
        cached_ids = self._ids.first(self._count).take(entries)
        miss_indices = np.flatnonzero(entries == 0)
        if not len(miss_indices):
            return cached_ids
        new_pieces = pieces.take(miss_indices)
        new_ids = tokenize(new_pieces)
        self._add(new_pieces, new_ids, slots.take(miss_indices))
        result_indices = np.arange(len(pieces))
        result_indices[miss_indices] = len(pieces) + np.arange(len(new_pieces))
        return pa.concat_arrays([cached_ids, new_ids]).take(result_indices)

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Find each piece's matching slot, or the first empty one, by linear probing."""
        data, offsets = flatten(pieces)
        slots = (span_hashes(data, offsets[:-1], offsets[1:]) % len(self._slots)).view(
            np.int64
        )
        cached_pieces = self._pieces.first(self._count)
        pending = np.arange(len(pieces))
        while len(pending):
            entries = self._slots.take(slots.take(pending))
            is_mismatch = pc.not_equal(cached_pieces.take(entries), pieces).to_numpy(
                zero_copy_only=False
            )
            collisions = np.flatnonzero(is_mismatch & (entries > 0))
            pending = pending.take(collisions)
            pieces = pieces.take(collisions)
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _add(self, pieces: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Insert the pieces, or evict the newer half of the cache if they do not fit.

        Pieces that do not fit, or that lose a slot collision, are retried on their next lookup.
        """
        if self._pieces.put(self._count, pieces) and self._ids.put(self._count, ids):
            self._slots[slots] = self._count + np.arange(len(pieces))
            self._count += len(pieces)
        else:
            self._count = max(self._count // 2, 1)
            self._slots[self._slots >= self._count] = 0


class _BinaryValueStore:
    """Binary values stored in preallocated buffers, so appends never copy existing values."""

    def __init__(self, capacity: int, avg_value_bytes: int):
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._data = np.empty(capacity * avg_value_bytes, np.uint8)

    def first(self, count: int) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), count, buffers)

    def put(self, index: int, values: pa.Array) -> bool:
        """Write `values` starting at `index` if they fit, and return whether they were written."""
        data, offsets = flatten(values)
        start = int(self._bounds[index])
        if index + len(offsets) > len(self._bounds) or start + len(data) > len(
            self._data
        ):
            return False
        self._data[start : start + len(data)] = data
        self._bounds[index : index + len(offsets)] = start + offsets
        return True
