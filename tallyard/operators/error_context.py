"""Summarize the data messages sent shortly before each broker error in the same conversation.

A message is in an error's context if it is earlier in the queue *and* its timestamp falls in a
window ending at the error's. Timestamps are not in queue order, so this is a two-dimensional range
count, and a plain range join would pair every error of a busy conversation with every message in
its window. This algorithm avoids materializing those pairs:

1. Time is split into buckets (``cell``) as long as the window. An error's window then covers two
   half-buckets, the start of its own bucket and the end of the previous one, each with only one
   time bound.
2. Within a half-bucket, rows are ranked by how many errors precede them in time. A message is
   within an error's bound if and only if its rank is lower.
3. ``a < b`` if and only if, at some bit, ``a`` has 0, ``b`` has 1 and all higher bits match.
   Grouping by (bit, higher bits) therefore puts a message and an error together at most once.
4. Within each group only the queue order condition remains, which a running aggregate handles.

Each row is replicated at most ``log2(errors in its bucket) + 1`` times per half-bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    getbit,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    when,
)

from tallyard.functions.times import MICROSECOND, to_epoch_units
from tallyard.operators.ordered import add_running_aggregates
from tallyard.operators.skew import estimate_salt_buckets, salted_join
from tallyard.sources.scratch import stage

BUCKET_KEY = ("conversation_id", "cell")
HALF_BUCKET_KEY = (*BUCKET_KEY, "reaches_back")


def error_context(
    errors: DataFrame, data_messages: DataFrame, window: timedelta
) -> DataFrame:
    """Return ``context_count``, ``first_data_seq`` and ``last_data_seq`` for each error.

    Both inputs must have ``seq``, ``conversation_id`` and ``enqueued_at``. The window is inclusive
    at both ends.
    """
    half_buckets, is_skewed = _build_half_buckets(errors, data_messages, window)
    is_error = col("is_error")
    rank_agg = {"rank": (F.sum, is_error.cast("long"))}
    bit_groups = (
        add_running_aggregates(
            half_buckets,
            HALF_BUCKET_KEY,
            ["offset", "is_error", "seq"],
            rank_agg,
            is_skewed,
        )
        .withColumn("bit", explode(sequence(lit(0), col("bits") - 1)))
        .where(getbit("rank", "bit") == is_error.cast("byte"))
        .select(
            *HALF_BUCKET_KEY,
            "bit",
            expr("shiftright(rank, bit + 1) AS higher_bits"),
            "seq",
            "is_error",
        )
    )

    data_seq = when(~is_error, col("seq"))
    context_aggs = {
        "context_count": (F.sum, (~is_error).cast("long")),
        "first_data_seq": (F.min, data_seq),
        "last_data_seq": (F.max, data_seq),
    }
    return (
        add_running_aggregates(
            bit_groups,
            [*HALF_BUCKET_KEY, "bit", "higher_bits"],
            ["seq"],
            context_aggs,
            is_skewed,
        )
        .where(is_error)
        .groupBy("seq", "conversation_id")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in context_aggs.items()
            )
        )
    )


def filter_near_errors(
    errors: DataFrame, data_messages: DataFrame, window: timedelta
) -> DataFrame:
    """Keep data messages in an error's time bucket or the previous one, usually a small fraction."""
    bucket = to_epoch_units(col("enqueued_at"), window)
    error_buckets = errors.select(
        "conversation_id", explode(array(bucket, bucket - 1)).alias("cell")
    )
    distinct_buckets = stage(error_buckets.distinct(), "cells")
    return (
        data_messages.withColumn("cell", bucket)
        .join(distinct_buckets, list(BUCKET_KEY), "left_semi")
        .drop("cell")
    )


def _build_half_buckets(
    errors: DataFrame, data_messages: DataFrame, window: timedelta
) -> tuple[DataFrame, bool]:
    """Return the errors and messages of every error's half-buckets, and whether any bucket is skewed.

    ``offset`` is negated in a half-bucket that looks back into the bucket before the error's.
    """
    timestamp = col("enqueued_at")
    is_lookback = col("reaches_back")
    offset = pmod(to_epoch_units(timestamp), lit(window // MICROSECOND)).alias("offset")
    bucket_columns = (
        "seq",
        "conversation_id",
        to_epoch_units(timestamp, window).alias("cell"),
        offset,
    )
    error_probes = errors.select(
        *bucket_columns, explode(lit([False, True])).alias("reaches_back")
    )
    error_probes = error_probes.withColumn(
        "cell", col("cell") - is_lookback.cast("int")
    )
    bit_widths = error_probes.groupBy(*HALF_BUCKET_KEY).agg(
        length(F.bin(count("*"))).alias("bits")
    )

    combined = error_probes.withColumnRenamed("reaches_back", "asks_back").unionByName(
        data_messages.select(*bucket_columns), allowMissingColumns=True
    )
    salt_buckets = estimate_salt_buckets(combined, BUCKET_KEY)
    joined = salted_join(
        combined, bit_widths, BUCKET_KEY, ["seq"], "inner", salt_buckets
    )
    half_buckets = joined.where(
        isnull("asks_back") | (col("asks_back") == is_lookback)
    ).select(
        *HALF_BUCKET_KEY,
        "seq",
        "bits",
        when(is_lookback, -col("offset")).otherwise(col("offset")).alias("offset"),
        isnotnull("asks_back").alias("is_error"),
    )
    return half_buckets, salt_buckets is not None
