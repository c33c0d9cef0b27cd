"""Approximate aggregations and membership tests based on small, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from tallyard.functions import calendar
from tallyard.functions.times import SECOND, floor_divide_interval
from tallyard.operators.skew import skew_aware_join
from tallyard.operators.takings import REPORT_WIDTHS, expand_by_period_width
from tallyard.sources.batches import BatchTable

# 2**15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
DISTINCT_PRECISION = 15


def monthly_sketches(
    df: DataFrame, date_column: str, **sketch_columns: str
) -> DataFrame:
    """Return each month's exact ``row_count`` and one HyperLogLog sketch per keyword argument."""
    return df.groupBy(calendar.month_index(date_column).alias("month")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(c, DISTINCT_PRECISION).alias(name)
            for name, c in sketch_columns.items()
        ),
    )


def estimate_period_distinct_counts(
    sketches_df: DataFrame, widths: Sequence[int] = REPORT_WIDTHS
) -> DataFrame:
    """Merge monthly sketches into distinct counts for January-aligned periods of each width."""
    sketch_columns = [name for name, dtype in sketches_df.dtypes if dtype == "binary"]
    return (
        expand_by_period_width(sketches_df, widths)
        .groupBy("interval_months", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def estimate_upload_lag_percentiles(
    uploads_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of sale-to-upload lag in seconds, within 0.01% rank error."""
    lag_seconds = floor_divide_interval(col("received_at") - col("sold_at"), SECOND)
    lag_percentiles = percentile_approx(
        lag_seconds, [pct / 100 for pct in percentiles], 10_000
    )
    lag_by_percentile = map_from_arrays(lit(list(percentiles)), "lags")
    return (
        uploads_df.dropna(subset="sold_at")
        .groupBy(calendar.floor_to_month("received_at").alias("month_start"))
        .agg(count("*").alias("upload_count"), lag_percentiles.alias("lags"))
        .select("*", explode(lag_by_percentile).alias("pct", "lag_seconds"))
        .select("month_start", "pct", "upload_count", "lag_seconds")
    )


def find_heavy_hitters(
    messages_df: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Return all devices with at least ``share`` of messages, and none below ``share - tolerance``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all messages,
    so it is sized to stay well within half the tolerance. Only sketches are shuffled.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must lie between 0 and the share")
    max_devices = ceil(1 / (share - tolerance))
    num_counters = max(ceil(10 / tolerance), max_devices)
    return (
        messages_df.agg(
            expr(f"approx_top_k(device_id, {max_devices}, {num_counters})").alias(
                "top"
            ),
            count("*").alias("total_messages"),
        )
        .select(inline("top").alias("device_id", "approx_messages"), "total_messages")
        .where(
            col("approx_messages") >= (share - tolerance / 2) * col("total_messages")
        )
    )


class StoredBloomFilter:
    """A Bloom filter over a table's keys, persisted as a table of 64-bit words.

    All bits for a key fall in one word, so building is one aggregation, probing is one join, and
    the filter never has to fit on one machine. The false positive rate is about 0.5%.
    """

    KEYS_PER_WORD = 4
    BITS_PER_KEY = 6

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.versions = BatchTable(spark, path)
        self.key = list(key)

    def build(self, df: DataFrame) -> None:
        """Build the filter from the keys in ``df``, superseding any previous version."""
        num_words = max(1, ceil(df.count() / self.KEYS_PER_WORD))
        words_df = df.groupBy(self._word(num_words)).agg(
            bit_or(self._mask()).alias("_bits")
        )
        metadata = {
            "words": num_words,
            "key_types": df.select(*self.key).schema.simpleString(),
        }
        self.versions.write(self.versions.next_number(), words_df, notes=metadata)

    def screen(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``maybe_stored``, which is false only for keys that are definitely not in the filter."""
        version = self.versions.last()
        metadata = self.versions.notes(version)
        if df.select(*self.key).schema.simpleString() != metadata["key_types"]:
            raise TypeError(f"the summary holds keys of type {metadata['key_types']}")
        probe_df = df.select("*", self._word(metadata["words"]))
        joined_df = skew_aware_join(
            probe_df, self.versions.read([version]), ["_word"], spread_by
        )
        has_all_bits = col("_bits").bitwiseAND(self._mask()).eqNullSafe(self._mask())
        return joined_df.select(*df.columns, has_all_bits.alias("maybe_stored"))

    def _word(self, num_words: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_words)).alias("_word")

    def _mask(self) -> Column:
        """Return a key's bitmask, using successive six-bit chunks of a second hash as positions."""
        position_hash = xxhash64(lit("bits"), *self.key)
        mask = lit(0).cast("long")
        for i in range(self.BITS_PER_KEY):
            position = shiftright(position_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), position)
            )
        return mask
