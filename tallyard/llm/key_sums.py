"""Count keys extracted from texts, such as words or byte n-grams, and sum their weights.

The key table grows with the corpus, so it cannot be broadcast, and shuffling one row per occurrence
is too expensive. A bounded set of the most frequent keys is therefore sent to the tasks for
map-side lookup, and only the remaining occurrences are joined. This also avoids hot-key skew.

Keys are binary values or non-negative integers. Tasks count binary keys by hashing and integer keys
by sorting, which is about three times as fast once a hash table would exceed the CPU cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    floor,
    log2,
    monotonically_increasing_id,
)

from tallyard.llm.arrays import SLICE_SIZE, RaggedArray, run_start_mask
from tallyard.llm.frames import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_arrow_columns,
)
from tallyard.llm.weight_tables import WeightTable, build_weight_table
from tallyard.sources.scratch import stage

KeyExtractor = Callable[[RaggedArray], pa.ListArray]


@dataclass(frozen=True)
class KeyCounts:
    """A materialized ``key``/``count`` table, its totals, and a predicate for common keys."""

    table: DataFrame
    total: int
    distinct: int
    is_common: Column


@dataclass(frozen=True)
class KeyWeights:
    """Weight lookup covering every possible key.

    ``common`` holds the ``key``, ``weight`` and training ``count`` of the most frequent keys.
    ``weigh`` adds ``weight`` and ``count`` columns to rows with any other ``key``.
    """

    keys_of: KeyExtractor
    key_type: str
    common: pa.Table
    weigh: Callable[[DataFrame], DataFrame]


def count_keys(
    docs: DataFrame,
    text: str,
    keys_of: KeyExtractor,
    key_type: str,
    max_common_keys: int,
) -> KeyCounts:
    """Count key occurrences across all texts, marking at most ``max_common_keys`` as common."""
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = map_batches(
        texts, partial(_count_batches, keys_of), f"key {key_type}, count bigint"
    )
    table = stage(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "counts"
    )

    bucket = floor(8 * log2("count"))
    histogram = sorted(
        table.groupBy(bucket).agg(count("*"), F.sum("count")).collect(), reverse=True
    )
    cumulative_keys = np.cumsum([n_keys for _, n_keys, _ in histogram])
    rare_buckets = [
        row[0]
        for row, n_keys in zip(histogram, cumulative_keys)
        if n_keys > max_common_keys
    ]
    total, distinct = (sum(row[column] for row in histogram) for column in (2, 1))
    return KeyCounts(table, total, distinct, bucket > max(rare_buckets, default=-1))


def sum_weights(
    docs: DataFrame, id_column: str, text: str, tables: Mapping[str, KeyWeights]
) -> DataFrame:
    """Return each row's ``id`` plus ``NAME_keys``, ``NAME_known`` and ``NAME_sum`` per table.

    The texts are scanned once and never shuffled.
    """
    schema = ", ".join(
        f"{name}_keys bigint, {name}_known bigint, {name}_sum double,"
        f" {name}_rare array<{table.key_type}>"
        for name, table in tables.items()
    )
    lookups = [
        (
            table.keys_of,
            build_weight_table(table.common.sort_by([("count", "descending")])),
        )
        for table in tables.values()
    ]
    rows = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    common_sums = with_arrow_columns(
        rows, sanitize_text("text"), partial(_sum_common_weights, lookups), schema
    )
    staged_sums = stage(
        common_sums.drop("text").withColumn("row", monotonically_increasing_id()),
        "sums",
    )

    metric_cols = [
        f"{name}_{metric}" for name in tables for metric in ("keys", "known", "sum")
    ]
    parts = [staged_sums.select("row", "id", *metric_cols)]
    for name, table in tables.items():
        rare_weights = table.weigh(
            staged_sums.select("row", explode(f"{name}_rare").alias("key"))
        )
        is_known = (col("count") > 0).cast("bigint").alias(f"{name}_known")
        parts.append(
            rare_weights.select("row", is_known, col("weight").alias(f"{name}_sum"))
        )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    totals = (F.sum(metric).alias(metric) for metric in metric_cols)
    doc_id = first("id", ignorenulls=True).alias("id")
    return combined.groupBy("row").agg(doc_id, *totals).drop("row")


def _keys(keys_of: KeyExtractor, texts: RaggedArray) -> pa.ListArray:
    """Extract keys in small chunks so that intermediate arrays stay in the CPU cache."""
    parts = [keys_of(chunk) for chunk in texts.slices(SLICE_SIZE // 8)]
    return pa.concat_arrays(parts) if len(parts) > 1 else parts[0]


def _count_batches(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for texts in RaggedArray.from_bytes(batch["text"]).slices(32 * SLICE_SIZE):
            key_arrays = (
                _keys(keys_of, chunk).values for chunk in texts.slices(2 * SLICE_SIZE)
            )
            keys, counts = zip(*map(_count_values, key_arrays))
            yield _merge_counts(pa.concat_arrays(keys), np.concatenate(counts))


def _count_values(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    if pa.types.is_integer(keys.type):
        distinct, counts = np.unique(keys.to_numpy(), return_counts=True)
        return pa.array(distinct), counts
    distinct, counts = pc.value_counts(keys).flatten()
    return distinct, counts.to_numpy()


def _merge_counts(keys: pa.Array, counts: np.ndarray) -> ColumnBatch:
    if pa.types.is_integer(keys.type):
        # The input consists of sorted runs, so a stable sort only has to merge them.
        order = np.argsort(keys.to_numpy(), kind="stable")
        sorted_keys = keys.to_numpy()[order]
        starts = np.flatnonzero(run_start_mask(sorted_keys))
        return sorted_keys[starts], np.add.reduceat(counts[order], starts)
    encoded = keys.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), counts).astype(
        np.int64
    )


def _sum_common_weights(
    tables: list[tuple[KeyExtractor, WeightTable]], column: pa.Array
) -> Iterator[ColumnBatch]:
    for texts in RaggedArray.from_bytes(column).slices(8 * SLICE_SIZE):
        output_cols = []
        for keys_of, table in tables:
            parts = (
                _split_common_keys(_keys(keys_of, chunk), table)
                for chunk in texts.slices(table.text_bytes)
            )
            output_cols += map(pa.concat_arrays, zip(*parts))
        yield output_cols


def _split_common_keys(keys: pa.ListArray, table: WeightTable) -> tuple[pa.Array, ...]:
    """Return each text's key count, common key count, common weight sum and rare keys."""
    weights = RaggedArray(table.weights_of(keys.values), keys.offsets.to_numpy())
    rare_indices = np.flatnonzero(np.isnan(weights.values))
    weights.values[rare_indices] = 0
    offsets = np.searchsorted(rare_indices, weights.offsets).astype(np.int32)
    n_keys = weights.lengths
    metrics = n_keys, n_keys - np.diff(offsets), weights.sums(weights.values, float)
    return *map(pa.array, metrics), pa.ListArray.from_arrays(
        offsets, keys.values.take(rare_indices)
    )
