"""Key lookups on a growing batch table without scanning its history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from tallyard.sources import files
from tallyard.sources.batches import BatchTable
from tallyard.sources.scratch import new_staging_path
from tallyard.streaming.job import start_query


class BatchIndex:
    """Indexes the latest value per key of a batch table in Spark's state store.

    A lookup runs the requested keys and any batches not yet indexed through a streaming
    aggregation, which emits the state of only those keys. Its cost is therefore independent of
    table size. Partial aggregation runs within each partition before the shuffle, so unlike a
    per-key state function it never sends all rows of a hot key to one task.

    The table is the source of truth and indexing a batch is idempotent, so restarts are safe.
    Batch names must ascend. Null values are ignored unless the batch metadata sets ``whole``.
    """

    def __init__(
        self,
        table: BatchTable,
        key_cols: Sequence[str],
        value_col: str,
        state_partitions: int | None = None,
    ):
        self.spark = table.spark
        self.table = table
        self.keys = list(key_cols)
        self.value = value_col
        self.partitions = state_partitions
        self.folder = f"{table.path}_index"

    def look_up(self, df: DataFrame, before_batch: str) -> DataFrame | None:
        """Return the latest value before ``before_batch`` for every known key in ``df``.

        The result may include other keys too. Returns None if the table has no earlier batch.
        """
        prior_batches = self.table.before(before_batch)
        if (latest_batch := next(prior_batches, None)) is None:
            return None
        last_indexed = next(
            files.glob_paths_reversed(self.spark, f"{self.folder}/fed/*"), ""
        ).rpartition("/")[2]
        entry_dfs = map(
            self._entries,
            [latest_batch, *takewhile(lambda name: name > last_indexed, prior_batches)],
        )
        keys_df = df.select(*self.keys)
        input_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [*entry_dfs, keys_df],
        )
        input_df.write.mode("append").parquet(f"{self.folder}/feed")
        result_df = self._run(input_df)
        files.make_folder(self.spark, f"{self.folder}/fed/{latest_batch}")
        return result_df

    def _entries(self, batch_name: str) -> DataFrame:
        df = self.table.read([batch_name])
        if not self.table.notes(batch_name).get("whole"):
            df = df.where(isnotnull(self.value))
        entry = struct(lit(batch_name).alias("batch"), self.value)
        return df.select(*self.keys, entry.alias("entry"))

    def _run(self, input_df: DataFrame) -> DataFrame:
        """Process pending input and return the last batch's output, as a restart may replay one."""
        latest_df = (
            self.spark.readStream.schema(input_df.schema)
            .parquet(f"{self.folder}/feed")
            .groupBy(*self.keys)
            .agg(F.max("entry")[self.value].alias(self.value))
            .where(isnotnull(self.value))
        )
        output_dir = new_staging_path(self.spark, "answers")
        output_paths = []

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_paths.append(f"{output_dir}/{batch_id}")
            batch_df.write.parquet(output_paths[-1])

        writer = latest_df.writeStream.foreachBatch(write_batch).trigger(
            availableNow=True
        )
        start_query(self.spark, writer, self.folder, self.partitions).awaitTermination()
        return self.spark.read.schema(latest_df.schema).parquet(output_paths[-1])
