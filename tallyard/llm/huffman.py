"""Canonical, length-limited Huffman coding of token ids, vectorized across blocks."""

from __future__ import annotations

import numpy as np

from tallyard.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ragged_arange,
    run_start_mask,
    windows,
)

# A code plus up to seven preceding bits in its first byte must fit in a 32-bit window.
MAX_CODE_BITS = 24
# Checkpoint interval: a bit offset is recorded after each block so decoding can start there.
IDS_PER_BLOCK = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge; unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with max_bits={max_bits}"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)

    level, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(items, kind="stable")
        level = items[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_items].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_items = 2 * (n_items - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths, with codes ordered by length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self.width - lengths[ids].astype(np.int64))
        table_offsets = lengths_to_offsets(spans)

        # Codes are left-aligned in a word; the table maps the next `width` bits to (id, length).
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = table_offsets[:-1].view(np.uint64) << np.uint64(
            64 - self.width
        )
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: table_offsets[-1]] = np.repeat(ids << 5 | lengths[ids], spans)

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each document's encoded bytes and checkpoints (the end bit offset of each block)."""
        flat_ids = ids.values.astype(np.intp)
        lengths = self.lengths[flat_ids]
        doc_bits = ids.sums(lengths)
        non_empty = ids.lengths > 0
        lengths[ids.offsets[1:][non_empty] - 1] += (-doc_bits[non_empty] % 8).astype(
            np.uint8
        )
        positions = lengths_to_offsets(lengths)
        starts = positions[ids.offsets]

        # Group codes by the 32-bit word they start in; a code may overflow into the next word.
        shifted = self.codes[flat_ids] >> (positions[:-1] & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(run_start_mask(positions[:-1] >> 5))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0)) | np.append(
            np.uint64(0), word_pairs
        )
        data = words.astype(">u4").view(np.uint8)[: starts[-1] // 8]

        blocks = ragged_arange(1, count_blocks(ids.lengths))
        doc_idx = blocks.row_numbers()
        ends = np.minimum(
            ids.offsets[doc_idx] + IDS_PER_BLOCK * blocks.values,
            ids.offsets[doc_idx + 1],
        )
        checkpoints = np.minimum(positions[ends] - starts[doc_idx], doc_bits[doc_idx])
        return RaggedArray(data, starts // 8), RaggedArray(checkpoints, blocks.offsets)

    def decode_blocks(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets, reading one id per block in each iteration."""
        padding = np.zeros(IDS_PER_BLOCK * self.width // 8 + 8, np.uint8)
        lookahead = windows(np.concatenate([data, padding]), ">u4").astype(np.uint32)
        entries = np.empty((int(sizes.max(initial=0)), len(starts)), np.uint32)
        positions = starts.astype(np.int64)
        mask = (1 << self.width) - 1
        for step_entries in entries:
            next_bits = lookahead[positions >> 3] >> (32 - self.width - (positions & 7))
            step_entries[:] = self.table[next_bits & mask]
            positions += step_entries & 31
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> 5


def count_blocks(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks per document, given each document's token count."""
    return -(-sizes.astype(np.int64) // IDS_PER_BLOCK)
