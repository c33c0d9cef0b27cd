"""Base class and query startup shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.session import changed_settings, with_default_settings
from tallyard.sources.batches import format_batch_name
from tallyard.sources.scratch import new_staging_path, temporary_stages

# State has no TTL, so keep it off-heap in RocksDB unless the session is configured otherwise.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    state_partitions: int | None,
) -> StreamingQuery:
    """Start a query in update output mode, with its checkpoint under ``folder``."""
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with _query_start_lock, with_default_settings(
        spark, ROCKSDB_STATE_SETTINGS
    ), changed_settings(spark, shuffle_conf):
        return writer.start(
            outputMode="update", checkpointLocation=f"{folder}/checkpoint"
        )


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and outputs in one directory.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Outputs are
    written once per batch name, which gives exactly-once semantics. To resume, recreate the job
    with the same ``folder`` and start it on the same source.

    Stateful jobs split their state into ``state_partitions`` partitions, by default the session's
    shuffle partition count. The count cannot be changed after the first run.
    """

    # Parquet writer options for the staged copy of each batch that ``save`` reads.
    file_options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.state_partitions = state_partitions

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep triggering at ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return start_query(self.spark, writer, self.folder, self.state_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent per ``batch_name``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a batch once as Parquet so ``save`` can prune columns, then clean it up."""
        with temporary_stages(self.spark):
            path = new_staging_path(self.spark, "batch")
            batch_df.write.options(**self.file_options).parquet(path)
            self.save(
                self.spark.read.schema(batch_df.schema).parquet(path),
                format_batch_name(batch_id),
            )
