"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash. An empty bin copies
the first non-empty bin in its own random probe sequence (optimal densification, Shrivastava 2017).
Only the lowest bits of each bin are stored, and the similarity estimate corrects for the resulting
collisions (b-bit minwise hashing, Li and Koenig 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tallyard.llm.arrays import (
    SLICE_SIZE,
    RaggedArray,
    chunk_row_ranges,
    mix,
    lengths_to_offsets,
)
from tallyard.llm.frames import ColumnBatch, sanitize_text, with_arrow_columns
from tallyard.llm.words import hash_shingles, hash_words

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Fingerprints are only comparable if built with the same config."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 64"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def probe_orders(self) -> np.ndarray:
        """Return each bin's probe sequence, a pseudorandom permutation of all bins."""
        sort_keys = mix(np.arange(1, self.bins**2 + 1, dtype=np.uint64))
        return np.argsort(sort_keys.reshape(self.bins, self.bins), axis=1)

    def minima(self, texts: RaggedArray) -> np.ndarray:
        """Return the minimum shingle hash per text and bin. A hash's high bits select its bin."""
        shingles = hash_shingles(hash_words(texts), self.shingle_words)
        bins = (shingles.values >> np.uint64(32)).view(np.int64) * self.bins >> 32
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        np.minimum.at(
            min_hashes, shingles.row_numbers() * self.bins + bins, shingles.values
        )
        return min_hashes.reshape(len(texts), self.bins)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the lowest bits of each bin into 64-bit words.

        Values are first rehashed with their bin index. Otherwise the densified copies of a short
        text's few shingles would collide with another text's together rather than independently.
        """
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = mix(min_hashes + np.arange(self.bins, dtype=np.uint64)) & np.uint64(
            2**self.bits - 1
        )
        low_bits = low_bits.reshape(len(min_hashes), -1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=2).view(np.int64)


def densify(min_hashes: np.ndarray, probe_orders: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
    non_empty = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, bins = np.nonzero(~non_empty & non_empty.any(axis=1, keepdims=True))
    n_probed = 0
    while len(rows):
        probes = probe_orders[bins, n_probed : 2 * n_probed + 1]
        hits = non_empty[rows[:, None], probes]
        found = hits.any(axis=1)
        source_bins = probes[found, hits[found].argmax(axis=1)]
        dense[rows[found], bins[found]] = min_hashes[rows[found], source_bins]
        rows = rows[~found]
        bins = bins[~found]
        n_probed = 2 * n_probed + 1
    return dense


def add_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    config: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Add a MinHash fingerprint of each full text as an ``array<bigint>``, without a shuffle.

    Words are split on whitespace, ignoring ASCII case. A text shorter than the shingle size forms
    a single shingle. Null, empty and blank texts share one fingerprint that is dissimilar to all
    others. The fingerprint depends only on the text, and an existing ``output_column`` is replaced.
    """

    def fingerprint_batch(column: pa.Array) -> Iterator[ColumnBatch]:
        texts = RaggedArray.from_bytes(column)
        probe_orders = config.probe_orders()
        # Short texts need many probes despite their size, so add a fixed overhead per row.
        for start, stop in chunk_row_ranges(
            lengths_to_offsets(texts.lengths + 8 * config.bins), SLICE_SIZE
        ):
            min_hashes = config.minima(texts.between(start, stop))
            packed = config.pack(densify(min_hashes, probe_orders))
            yield [
                RaggedArray(
                    packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
                ).to_lists()
            ]

    return with_arrow_columns(
        docs,
        sanitize_text(text_column),
        fingerprint_batch,
        f"`{output_column}` array<bigint>",
    )


def estimate_jaccard(
    first: Column | str, second: Column | str, config: MinHashConfig = MinHashConfig()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
    lowest_bits = sum(1 << shift for shift in range(0, 64, config.bits))
    mask = lit(np.uint64(lowest_bits).view(np.int64).item()).cast("bigint")

    def count_mismatches(left: Column, right: Column) -> Column:
        difference = left.bitwiseXOR(right)
        for step in range(config.bits.bit_length() - 1):
            difference = difference.bitwiseOR(shiftrightunsigned(difference, 1 << step))
        return bit_count(difference.bitwiseAND(mask))

    mismatches = aggregate(
        zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
    )
    estimate = 1 - mismatches / (config.bins * (1 - 0.5**config.bits))
    return when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))
