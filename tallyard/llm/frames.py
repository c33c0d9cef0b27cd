"""DataFrame helpers for the text operators: Arrow batch processing, join keys and skew handling."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import inf
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.llm.arrays import run_start_mask
from tallyard.session import shuffle_partitions

ColumnBatch = Sequence[pa.Array | np.ndarray | Sequence]


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_join_key(id_column: str, text_column: str) -> Column:
    """Build a compact document join key that tolerates null or duplicate ids."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` with an Arrow UDF, replacing any with the same name.

    ``batch_fn`` receives one Arrow batch of ``source`` and yields the new columns in row order, in
    any number of chunks. Only ``source`` leaves the JVM, and all other columns are preserved.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in batch_fn(batch):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-run it for a filter on its output.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    result_df = df.withColumn(result_column, udf(source))
    return result_df.withColumns(
        {name: col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in partition_fn(batches)
        ),
        spark_schema,
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by an integer ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def salt(df: DataFrame, *columns: Column | str) -> Column:
    """Return a deterministic salt that spreads one key's rows across all shuffle partitions."""
    return pmod(xxhash64(*columns), lit(4 * shuffle_partitions(df.sparkSession)))


def with_salted_group_extreme(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[str], Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the ``F.min`` or ``F.max`` of ``value_column`` over rows with the same non-null ``key``.

    Unlike a plain window, this avoids shuffling a whole hot key to one partition: rows are salted
    by value, and only one partial aggregate per salt is combined for each key.
    """
    salt_column = temp_column_name()
    salted = df.withColumn(salt_column, salt(df, value_column))
    partial_agg = salted.groupBy(key, salt_column).agg(
        agg_fn(value_column).alias(output_column)
    )
    final_agg = partial_agg.withColumn(
        output_column, agg_fn(output_column).over(Window.partitionBy(key))
    )
    return salted.join(final_agg, [key, salt_column]).drop(salt_column)


def with_range_bucket(
    df: DataFrame, order_column: str, n_buckets: int, output_column: str
) -> DataFrame:
    """Assign rows to ``n_buckets`` ascending ranges of roughly equal size; nulls go in the first.

    Only ``order_column`` is scanned to compute the split points. They are then constants, so a
    retried task assigns every row to the same bucket.
    """
    numeric_column = temp_column_name()
    numeric_df = df.withColumn(
        numeric_column, coalesce(col(order_column).cast("double"), lit(-inf))
    )
    quantiles = numeric_df.approxQuantile(
        numeric_column, [n / n_buckets for n in range(n_buckets)], 0.1 / n_buckets
    )[1:]
    splits = [-inf, *(sorted(set(quantiles) - {-inf}) or [0.0]), inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=numeric_column, outputCol=output_column
    ).transform(numeric_df)
    return bucketed.withColumn(
        output_column, least(col(output_column).cast("int"), lit(n_buckets - 1))
    ).drop(numeric_column)


def _to_record_batch(columns: ColumnBatch, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
