"""Bounded key-to-weight lookup tables, optimized for one lookup per word or byte of text.

Both are built from ``key`` and ``weight`` columns sorted by descending key frequency, and return
NaN for missing keys. ``text_bytes`` is the preferred batch size per lookup call, in bytes of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import SLICE_SIZE, mix

_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("weight", "<f8")])


class IntegerWeightTable:
    """A multi-level hash table in which colliding keys overflow to the next level.

    On a collision the more frequent key keeps the slot, so nearly all lookups take one memory read.
    """

    # Small enough for the working arrays to fit in the CPU cache.
    text_bytes = SLICE_SIZE // 8

    def __init__(self, table: pa.Table):
        pending = np.empty(len(table), _ENTRY_DTYPE)
        pending["key"], pending["weight"] = table["key"], table["weight"]
        self.levels: list[np.ndarray] = []
        while len(pending) or not self.levels:
            self.levels.append(
                level := np.zeros(1 << max(len(pending).bit_length(), 1), _ENTRY_DTYPE)
            )
            level["key"], level["weight"] = -1, np.nan
            slots = self._slots(pending["key"], len(self.levels) - 1)
            unique_slots, first_indices = np.unique(slots, return_index=True)
            level[unique_slots] = pending[first_indices]
            pending = np.delete(pending, first_indices)

    def weights_of(self, keys: pa.Array) -> np.ndarray:
        """Look up the weight of each non-negative integer key."""
        return self._probe(keys.to_numpy(), 0)

    def _probe(self, keys: np.ndarray, level: int) -> np.ndarray:
        entries = self.levels[level].take(self._slots(keys, level))
        weights = entries["weight"].copy()
        misses = np.flatnonzero(entries["key"] != keys)
        weights[misses] = np.nan
        collisions = misses[entries["key"][misses] >= 0]
        if len(collisions) and level + 1 < len(self.levels):
            weights[collisions] = self._probe(keys[collisions], level + 1)
        return weights

    def _slots(self, keys: np.ndarray, level: int) -> np.ndarray:
        multiplier = mix(np.array([level + 1], np.uint64)) | np.uint64(1)
        slots = keys.view(np.uint64) * multiplier
        slots >>= np.uint64(65 - len(self.levels[level]).bit_length())
        return slots.view(np.int64)


class BinaryWeightTable:
    """A lookup table for byte string keys, which Arrow hashes and compares in full."""

    # Arrow rebuilds its hash table on every call, so use large batches to amortize the cost.
    text_bytes = 8 * SLICE_SIZE

    def __init__(self, table: pa.Table):
        self.keys = table["key"].combine_chunks()
        self.weights = np.append(table["weight"].to_numpy(), np.nan)

    def weights_of(self, keys: pa.Array) -> np.ndarray:
        """Look up the weight of each byte string key."""
        return self.weights[
            pc.index_in(keys, self.keys).fill_null(len(self.keys)).to_numpy()
        ]


WeightTable = IntegerWeightTable | BinaryWeightTable


def build_weight_table(table: pa.Table) -> WeightTable:
    """Build an integer or binary weight table, depending on the type of the ``key`` column."""
    return (
        IntegerWeightTable
        if pa.types.is_integer(table["key"].type)
        else BinaryWeightTable
    )(table)
