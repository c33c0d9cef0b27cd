"""Set similarity join between two small groups: a bitmap filter, then exact verification.

Each element of a set toggles one bit of its signature. Shared elements cancel out under XOR, so the
Hamming distance between two signatures is at most the size of the sets' symmetric difference. This
gives an upper bound on the overlap (Sandes, Teodoro and Melo 2020), with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import RaggedArray, run_start_mask
from tallyard.llm.frames import ColumnBatch, align_batches_to_groups

# Bit flags for a set's side of the join. Both are set when the tile is a self-join.
LEFT, RIGHT = 1, 2


class Tile:
    """A block of sorted sets of similar size, with signatures of two to four bits per element."""

    def __init__(self, sets: RaggedArray, sides: np.ndarray, threshold: Fraction):
        self.sets = list(sets)
        self.sizes = sets.lengths
        self.sides = sides
        self.share = threshold.numerator, threshold.numerator + threshold.denominator
        n_bits = max(64, 2 << int(self.sizes.max()).bit_length())
        self.signatures = np.concatenate(
            [signatures(chunk, n_bits) for chunk in sets.slices()]
        )

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left set's index with its right-side candidates; every pair appears once."""
        candidates = np.flatnonzero(self.sides & RIGHT)
        for left in np.flatnonzero(self.sides & LEFT).tolist():
            yield left, (
                candidates[candidates > left]
                if self.sides[left] & RIGHT
                else candidates
            )

    def within_reach(self, left: int, candidates: np.ndarray) -> list[int]:
        """Return the candidates whose size and signature allow enough overlap with the left set."""
        if not len(candidates):
            return []
        size = self.sizes[left]
        sizes = self.sizes[candidates]
        differing_bits = np.bitwise_count(
            self.signatures[candidates] ^ self.signatures[left]
        )
        min_distance = np.maximum(
            differing_bits.sum(axis=1, dtype=np.int64), np.abs(sizes - size)
        )
        return candidates[
            self._enough((size + sizes - min_distance) // 2, size + sizes)
        ].tolist()

    def overlap_if_linked(self, left: int, right: int) -> int:
        """Return the exact intersection size if the pair meets the Jaccard threshold, else 0."""
        left_set = self.sets[left]
        right_set = self.sets[right]
        overlap = np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )
        return overlap if self._enough(overlap, len(left_set) + len(right_set)) else 0

    def _enough(self, overlap, total_size):
        return overlap * self.share[1] >= total_size * self.share[0]


def signatures(sets: RaggedArray, n_bits: int) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words. ``n_bits`` must be a power of two."""
    words = np.zeros(len(sets) * n_bits // 64, np.uint64)
    bit_idx = sets.row_numbers() * n_bits + (sets.values.view(np.int64) & (n_bits - 1))
    np.bitwise_xor.at(
        words, bit_idx >> 6, np.uint64(1) << (bit_idx & 63).view(np.uint64)
    )
    return words.reshape(len(sets), -1)


def all_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield both labels and the intersection and union sizes of every similar pair in each tile."""
    for batch in align_batches_to_groups(batches, "tile"):
        links = []
        for tile, labels in _tiles(batch, threshold):
            for left, candidates in tile.rows():
                for right in tile.within_reach(left, candidates):
                    if overlap := tile.overlap_if_linked(left, right):
                        union = tile.sizes[left] + tile.sizes[right] - overlap
                        links.append((labels[left], labels[right], overlap, union))
                if len(links) > 10_000:
                    yield np.array(links).T
                    links = []
        yield np.array(links, np.int64).reshape(-1, 4).T


def spanning_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Link each label to the minimum label of its connected component within each tile.

    Sets that share a label or are already transitively connected are not compared again, so a tile
    full of near-duplicates needs only one intersection per set.
    """
    for batch in align_batches_to_groups(batches, "tile"):
        roots_per_tile = []
        for tile, labels in _tiles(batch, threshold):
            roots_per_tile.append(roots := labels.copy())
            for left, candidates in tile.rows():
                for right in tile.within_reach(
                    left, candidates[roots[candidates] != roots[left]]
                ):
                    if roots[left] != roots[right] and tile.overlap_if_linked(
                        left, right
                    ):
                        low, high = sorted((roots[left], roots[right]))
                        roots[roots == high] = low
        labels = batch["label"].to_numpy()
        roots = np.concatenate(roots_per_tile)
        yield np.unique([labels[labels != roots], roots[labels != roots]], axis=1)


def _tiles(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[Tile, np.ndarray]]:
    sets = RaggedArray.from_bytes(batch["elements"], "<u8")
    sides = batch["side"].to_numpy()
    labels = batch["label"].to_numpy()
    bounds = [
        *np.flatnonzero(run_start_mask(batch["tile"].to_numpy())).tolist(),
        len(batch),
    ]
    for start, stop in zip(bounds, bounds[1:]):
        yield Tile(sets.between(start, stop), sides[start:stop], threshold), labels[
            start:stop
        ]
