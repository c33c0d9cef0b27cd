"""Represent each text's set of word shingles as a sorted array, with the rarest shingles first.

Prefix filtering is exact under any ordering shared by all texts, but a good ordering makes it more
selective. The ordering here comes from two fixed-size arrays of hashed counters over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.arrays import RaggedArray, run_start_mask
from tallyard.llm.frames import ColumnBatch, map_batches, sanitize_text
from tallyard.llm.words import rolling_polynomial_hash, hash_shingles, hash_words

_NUM_STRIPES = 64
# Minimum rank of shingles observed to repeat. Lower ranks are estimated from word frequencies.
_REPEATED = 192


@dataclass(frozen=True)
class Shingler:
    """Converts texts to shingle sets. Elements pack an 8-bit frequency rank above a 56-bit hash."""

    width: int
    word_ranks: np.ndarray
    shingle_ranks: np.ndarray

    def sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the distinct shingles of each text, in ascending order."""
        words = hash_words(texts)
        shingles = hash_shingles(words, self.width)
        word_ranks = self.word_ranks[_slots(words, len(self.word_ranks))].astype(
            np.int32
        )
        rank_sums = rolling_polynomial_hash(
            RaggedArray(word_ranks, words.offsets), self.width, np.int32(1)
        ).values
        repeat_ranks = self.shingle_ranks[_slots(shingles, len(self.shingle_ranks))]
        ranks = np.maximum(np.minimum(rank_sums, _REPEATED - 1), repeat_ranks).astype(
            np.uint64
        )
        ranked = RaggedArray(
            ranks << np.uint64(56) | shingles.values >> np.uint64(8), shingles.offsets
        )
        for elements in ranked:
            elements.sort()
        is_distinct = run_start_mask(ranked.values)
        is_distinct[ranked.offsets[:-1][ranked.lengths > 0]] = True
        return ranked.where(is_distinct)


def fit_shingler(docs: DataFrame, text: str, width: int, counters: int) -> Shingler:
    """Count words and shingles in ``counters`` hash buckets each, and derive frequency ranks."""
    if width < 1 or counters < _NUM_STRIPES or counters & (counters - 1):
        raise ValueError(
            f"width must be positive, and counters a power of two from {_NUM_STRIPES} on"
        )
    schema = "stripe int, counts binary"
    texts_df = docs.select(sanitize_text(text).alias("text"))
    partial_counts_df = map_batches(
        texts_df, partial(_count_hashed_frequencies, width, counters), schema
    )
    totals = np.zeros((_NUM_STRIPES, 2 * counters // _NUM_STRIPES))
    for stripe, counts in map_batches(
        partial_counts_df.repartition("stripe"), _add_up, schema
    ).collect():
        totals[stripe] = np.frombuffer(counts, np.int64)

    word_counts, shingle_counts = totals.reshape(2, counters)
    word_ranks = 2 * np.log2(
        np.maximum(word_counts / (np.quantile(word_counts, 0.25) + 1), 1)
    )
    noise_floor = np.median(shingle_counts)
    excess = np.maximum(shingle_counts - noise_floor, 1)
    is_repeated = excess > 2 + 6 * np.sqrt(noise_floor)
    shingle_ranks = np.where(is_repeated, _REPEATED + np.log2(excess), 0)
    return Shingler(width, word_ranks.astype(np.uint8), shingle_ranks.astype(np.uint8))


def _slots(hashes: RaggedArray, counters: int) -> np.ndarray:
    return hashes.values.view(np.int64) & (counters - 1)


def _count_hashed_frequencies(
    width: int, counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    counts = np.zeros((2, counters), np.int64)
    for batch in batches:
        for texts in RaggedArray.from_bytes(batch["text"]).slices():
            words = hash_words(texts)
            np.add.at(counts[0], _slots(words, counters), 1)
            np.add.at(counts[1], _slots(hash_shingles(words, width), counters), 1)
    if counts.any():
        yield range(_NUM_STRIPES), [
            stripe.tobytes() for stripe in counts.reshape(_NUM_STRIPES, -1)
        ]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        partial_counts = RaggedArray.from_bytes(batch["counts"], "i8")
        for stripe, counts in zip(
            batch["stripe"].tolist(), partial_counts, strict=True
        ):
            totals[stripe] = totals.get(stripe, 0) + counts
    yield list(totals), [counts.tobytes() for counts in totals.values()]
