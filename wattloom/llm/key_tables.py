"""Bounded-memory key counting and lookup within a task. Keys are strings or non-negative 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MOST_TALLIED = 1 << 20
_FREE = -1
# 2^64 divided by the golden ratio, for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sum_counts_by_key(parts: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield a partial ``count`` per ``key``. Integer keys are sort-merged and flushed at about a million keys."""
    keys = counts = np.empty(0, np.int64)
    for part in parts:
        if not pa.types.is_integer(part.type):
            yield pa.record_batch(pc.value_counts(part).flatten(), ["key", "count"])
            continue
        keys, counts = map(
            np.concatenate,
            zip((keys, counts), np.unique(part.to_numpy(), return_counts=True)),
        )
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=_FREE))
        keys = keys[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        if len(keys) > _MOST_TALLIED:
            yield pa.record_batch([keys, counts], ["key", "count"])
            keys = counts = np.empty(0, np.int64)
    if len(keys):
        yield pa.record_batch([keys, counts], ["key", "count"])


def build_lookup_table(
    keys: pa.Array, values: np.ndarray
) -> NumericLookupTable | StringLookupTable:
    """Build a callable that maps an array of keys to their ``values``, or NaN if missing. ``keys`` must be unique."""
    return (
        NumericLookupTable if pa.types.is_integer(keys.type) else StringLookupTable
    )(keys, values)


class NumericLookupTable:
    """A hash table with linear probing and a load factor of at most 0.5."""

    def __init__(self, keys: pa.Array, values: np.ndarray) -> None:
        keys, self._bits = keys.to_numpy(), max(1, (2 * len(keys) - 1).bit_length())
        self._keys, self._values = np.full(1 << self._bits, _FREE), np.full(
            1 << self._bits, np.nan
        )
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            first_per_slot = np.unique(slots, return_index=True)[1]
            inserted = first_per_slot[self._keys[slots[first_per_slot]] == _FREE]
            self._keys[slots[inserted]], self._values[slots[inserted]] = (
                keys[pending[inserted]],
                values[pending[inserted]],
            )
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self._keys)

    def __call__(self, keys: pa.Array) -> np.ndarray:
        keys = keys.to_numpy()
        slots = self._home(keys)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending := pending[self._keys[slots[pending]] != _FREE]):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * _MULTIPLIER
        hashes >>= 64 - self._bits
        return hashes.view(np.int64)


class StringLookupTable:
    def __init__(self, keys: pa.Array, values: np.ndarray) -> None:
        self._keys, self._values = keys, values

    def __call__(self, keys: pa.Array) -> np.ndarray:
        # Build the hash table from the query keys and probe it with the stored keys to keep it small.
        encoded = keys.dictionary_encode()
        values_by_index = np.full(len(encoded.dictionary) + 1, np.nan)
        values_by_index[
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        ] = self._values
        return values_by_index[encoded.indices.to_numpy()]
