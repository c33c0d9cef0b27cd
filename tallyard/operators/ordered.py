"""Top-N and running aggregates that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import stage

MAX_RANGES = 20_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the window group limit to each input partition before the shuffle, which reduces
    skew from hot keys. The optimization only applies up to a threshold, so ``count`` is validated.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= count <= threshold:
        raise ValueError(
            f"count must lie between 1 and spark.sql.optimizer.windowGroupLimitThreshold"
            f" ({threshold}), not {count}"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= count)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Callable, Column]],
    split_groups: bool,
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` column for each entry in ``aggregates``.

    Aggregates are computed per group, up to and including the current row. ``keys`` must be
    non-null and ``order_by`` must have no ties. With ``split_groups``, rows are range-partitioned
    first to spread large groups across tasks, and each partition's results are then combined with
    the aggregates of the preceding partitions.
    """
    if not split_groups:
        return df.withColumns(
            _apply_window_aggregates(
                aggregates, _cumulative_window(keys, order_by, Window.currentRow)
            )
        )

    partition_keys = [*keys, "_piece"]
    partitioned_df = df.repartitionByRange(_range_count(df), *keys, *order_by)
    staged_df = stage(partitioned_df.withColumn("_piece", spark_partition_id()))

    preceding_window = _cumulative_window(keys, ["_piece"], -1)
    partition_aggs = {
        name: (agg_fn, col(name)) for name, (agg_fn, _) in aggregates.items()
    }
    # Only groups that span a partition boundary need a carry-over: at most one row per boundary.
    carryover_df = (
        staged_df.groupBy(*partition_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                **_apply_window_aggregates(partition_aggs, preceding_window),
                "_earlier": F.count("*").over(preceding_window),
            }
        )
        .where(col("_earlier") > 0)
        .select(*partition_keys, struct(*aggregates).alias("_carried"))
    )
    merge_fns = {F.sum: _null_safe_add, F.min: least, F.max: greatest}
    merged_columns = {
        name: merge_fns[agg_fn](col(name), col("_carried")[name])
        for name, (agg_fn, _) in aggregates.items()
    }
    return (
        staged_df.withColumns(
            _apply_window_aggregates(
                aggregates,
                _cumulative_window(partition_keys, order_by, Window.currentRow),
            )
        )
        .join(broadcast(carryover_df), partition_keys, "left")
        .withColumns(merged_columns)
        .select(*df.columns, *aggregates)
    )


def add_prefix_sum(
    df: DataFrame, order_column: str, value: Column, output_column: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``value`` by ``order_column``; 0 for the first row.

    ``order_column`` must be numeric and unique. ``df`` is evaluated three times, so stage it first
    if it is expensive to compute.
    """
    bucketed_df, carryover, bucket_prefix = _build_prefix_aggregate(
        df, order_column, F.sum(value), operator.add
    )
    prefix_sum = coalesce(carryover, lit(0)) + coalesce(bucket_prefix, lit(0))
    return bucketed_df.withColumn(output_column, prefix_sum).drop("_range")


def add_prefix_max(
    df: DataFrame, order_column: str, value: Column, output_column: str
) -> DataFrame:
    """Like :func:`add_prefix_sum`, but add the maximum preceding value; null if there is none."""
    bucketed_df, carryover, bucket_prefix = _build_prefix_aggregate(
        df, order_column, F.max(value), max
    )
    return bucketed_df.withColumn(
        output_column, greatest(carryover, bucket_prefix)
    ).drop("_range")


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], frame_end: int
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _apply_window_aggregates(
    aggregates: Mapping[str, tuple[Callable, Column]], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in aggregates.items()
    }


def _range_count(df: DataFrame) -> int:
    """Return the number of ranges: several per task, so that hash partitioning balances the load."""
    return min(4 * shuffle_partitions(df.sparkSession), MAX_RANGES)


def _null_safe_add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


def _build_prefix_aggregate(
    df: DataFrame,
    order_column: str,
    aggregate: Column,
    merge_fn: Callable[[int, int], int],
) -> tuple[DataFrame, Column, Column]:
    """Return the bucketed rows, the carry-over from earlier buckets and the in-bucket prefix.

    Bucket boundaries are quantiles, so buckets stay balanced even if ``order_column`` is skewed.
    Only one value per bucket is collected to the driver, and the boundaries are constants, so a
    retried task sees the same rows.
    """
    num_buckets = _range_count(df)
    quantiles = df.approxQuantile(
        order_column,
        [n / num_buckets for n in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    splits = [-inf, *sorted(set(quantiles) or {0.0}), inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_column, outputCol="_range"
    ).transform(df)
    bucketed_df = bucketed_df.withColumn("_range", col("_range").cast("int"))

    bucket_aggs = dict(bucketed_df.groupBy("_range").agg(aggregate).collect())
    carryover_values, acc = [], None
    for bucket in range(len(splits) - 1):
        carryover_values.append(acc)
        if bucket_aggs.get(bucket) is not None:
            acc = (
                bucket_aggs[bucket]
                if acc is None
                else merge_fn(acc, bucket_aggs[bucket])
            )

    carryover = get(lit(carryover_values).cast("array<bigint>"), "_range")
    return (
        bucketed_df,
        carryover,
        aggregate.over(_cumulative_window(["_range"], [order_column], -1)),
    )
