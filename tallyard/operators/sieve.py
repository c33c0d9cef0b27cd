"""Prefilter rows with a Bloom filter so that only those with candidate keys are shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallyard.functions.quoting import identifier
from tallyard.sources.scratch import stage

# Maximum filter size in 64-bit words, regardless of the number of keys.
WORDS = 1 << 19
BITS_PER_KEY = 3


class BroadcastBloomFilter:
    """A Bloom filter over the rows of ``keys_df`` that is small enough to broadcast.

    There are no false negatives. The false positive rate is about 1% at two million keys and rises
    as the filter fills, so candidate rows must still be verified with an exact match.
    """

    def __init__(self, keys_df: DataFrame):
        # Skip collated columns: strings that compare equal may have different hashes.
        self.types = {
            name: dtype for name, dtype in keys_df.dtypes if " collate " not in dtype
        }
        word_index, mask = _place(col("_hash"))
        words_df = (
            self._hashed(keys_df)
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
        self.words = stage(words_df, "sieve")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        if not self.types.items() <= set(df.dtypes):
            raise TypeError(
                f"the key {list(self.types)} must have the same types on both sides"
            )
        word_index, mask = _place(col("_hash"))
        probed_df = self._hashed(df).join(
            broadcast(self.words), word_index == col("_word"), "left"
        )
        is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        temp_columns = ("_hash", "_word", "_bits")
        return probed_df.where(is_candidate).drop(*temp_columns), probed_df.where(
            ~is_candidate
        ).drop(*temp_columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(lit(0), *map(identifier, self.types)))


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index, from the low hash bits, and its bitmask, from the high bits."""
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i) % 64 for i in range(BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    return key_hash.bitwiseAND(WORDS - 1), reduce(lambda a, b: a.bitwiseOR(b), masks)
