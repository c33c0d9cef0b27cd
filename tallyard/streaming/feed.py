"""Streaming sources: a Parquet file stream, and replay of a table through such a stream."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from tallyard.session import with_default_settings
from tallyard.sources.scratch import new_scratch_path
from tallyard.streaming.job import StreamJob

# Small row groups let many tasks read in parallel even when a chunk has only a few files.
ROW_GROUP_BYTES = 4 << 20

BYTES_PER_BATCH = 64 << 30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first.

    Micro-batches are capped by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    Either limit only spreads a backlog over more batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split rows by ``order_col`` into at most ``num_ranges`` contiguous, similar-sized ranges."""
    if num_ranges < 2:
        return [df]
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    (bounds,) = df.agg(percentile_approx(order_col, quantiles, 1_000)).first()
    column = col(order_col)
    bound_filters = [
        lit(False),
        *(column <= bound for bound in sorted(set(bounds or ()))),
        lit(True),
    ]
    return [
        df.where(~previous & current) for previous, current in pairwise(bound_filters)
    ]


def play_back(
    job: StreamJob, df: DataFrame, order_col: str, deliveries: int = 3
) -> DataFrame:
    """Backfill a new streaming job from a table, and return its result.

    Rows are replayed in up to ``deliveries`` chunks, in ascending ``order_col`` order. The query
    stops after each chunk and resumes from its checkpoint for the next, as a scheduled job would.
    """
    input_dir = new_scratch_path(job.spark, "inbox")
    # Each chunk of a sorted table covers only some input splits, so add more to keep all cores busy.
    min_partitions = str(max(deliveries, 1) * job.spark.sparkContext.defaultParallelism)
    for chunk_df in split_into_ranges(df, order_col, deliveries):
        with with_default_settings(
            job.spark, {"spark.sql.files.minPartitionNum": min_partitions}
        ):
            chunk_df.write.mode("append").option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(input_dir)
        job.start(read_file_stream(job.spark, input_dir, df.schema)).awaitTermination()
    return job.result()
