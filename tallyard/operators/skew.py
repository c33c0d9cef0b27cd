"""Salted joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyard.functions.values import constant_array
from tallyard.session import shuffle_partitions

SLOTS_PER_PARTITION = 64
MAX_SLOTS = 1 << 18
MIN_ROWS_PER_SALT_BUCKET = 1_000


def estimate_salt_buckets(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    A single pass counts rows per hash slot, which bounds the size of the histogram, and only the
    hot slots are collected. Each bucket targets about a quarter of an evenly distributed shuffle
    partition, so a hot key gets more buckets on a larger cluster.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_slots = min(SLOTS_PER_PARTITION * num_partitions, MAX_SLOTS)
    slot = pmod(xxhash64(*join_keys), lit(num_slots)).cast("int")
    slot_counts_df = df.groupBy(slot.alias("slot")).count()

    rows_per_bucket = greatest(
        F.sum("count") / min(4 * num_partitions, num_slots // 4),
        lit(MIN_ROWS_PER_SALT_BUCKET),
    )
    buckets_by_hot_slot = dict(
        slot_counts_df.agg(
            collect_list(struct("*")).alias("slots"), rows_per_bucket.alias("part_rows")
        )
        .select(inline("slots"), "part_rows")
        .select(
            "slot", ceil(col("count") / col("part_rows")).cast("int").alias("parts")
        )
        .where(col("parts") > 1)
        .collect()
    )
    if not buckets_by_hot_slot:
        return None
    return get(
        constant_array(
            (buckets_by_hot_slot.get(i, 1) for i in range(num_slots)), "int"
        ),
        slot,
    )


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, salting only the hot keys.

    Fact rows with a hot key are salted by a hash of ``spread_by``, and the matching lookup rows are
    replicated to every salt bucket. Neither side has to be small, and the salt is deterministic
    across task retries. The fact keys are counted first: if ``fact_df`` is expensive to compute,
    stage it, or pass a cheaper DataFrame with the same keys as ``count_on``.
    """
    salt_buckets = estimate_salt_buckets(
        fact_df if count_on is None else count_on, join_keys
    )
    return salted_join(fact_df, lookup_df, join_keys, spread_by, how, salt_buckets)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    salt_buckets: Column | None,
) -> DataFrame:
    """Like :func:`skew_aware_join`, with a precomputed :func:`estimate_salt_buckets` result."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if fact_df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise TypeError(
            f"the key {list(join_keys)} must have the same types on both sides"
        )
    if salt_buckets is None:
        return fact_df.join(lookup_df, list(join_keys), how)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(*spread_by), salt_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
