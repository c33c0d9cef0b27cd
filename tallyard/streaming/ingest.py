"""Streaming versions of the listener. Results are exact if batches arrive in ``seq`` order.

State is kept in Spark's state store, so the cost of a batch is independent of history size. State
has no TTL, because a late message must not reopen a conversation or be treated as new.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, xxhash64

from tallyard.operators import conversations
from tallyard.operators.listener import Listener, StoredBatch
from tallyard.operators.loaders import STATUS
from tallyard.operators.messages import (
    DEFAULT_MESSAGE_TYPES,
    ListenerSettings,
    MessageTypes,
    judge_messages,
    filter_by_type,
)
from tallyard.operators.sieve import BroadcastBloomFilter
from tallyard.sources.batches import BatchTable, MergedTable
from tallyard.sources.error_log import ErrorLog
from tallyard.streaming.index import BatchIndex
from tallyard.streaming.job import StreamJob


class ListenerStream(StreamJob):
    """Runs the listener on incoming messages, tracking each conversation's close event."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ListenerSettings,
        log: ErrorLog | None = None,
        callbacks: Sequence[Callable[[StoredBatch], None]] = (),
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions)
        self.listener = Listener(
            spark, folder, settings, log, callbacks, state_partitions
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return judge_messages(stream_df, self.listener.settings)

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        self.listener.save(batch_name, batch_df)

    def result(self) -> DataFrame:
        return self.listener.outcomes()


class ConversationStateStream(StreamJob):
    """Maintains a conversation state table; each batch writes only the changed conversations."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ListenerSettings,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions)
        self.settings = settings
        self.tallies = MergedTable(
            spark, f"{folder}/states", conversations.merge_tallies
        )
        self.endings = BatchIndex(
            self.tallies.batches, ["conversation_id"], "ending", state_partitions
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return judge_messages(stream_df, self.settings).drop("body")

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        close_events_df = conversations.resolve_close_events(
            batch_df, self.endings.look_up(batch_df, batch_name)
        )
        self.tallies.update(
            batch_name,
            conversations.aggregate_conversations(
                conversations.with_close_event(batch_df, close_events_df)
            ),
        )

    def result(self) -> DataFrame:
        return conversations.derive_conversation_states(self.tallies.read())


class DeviceStatusStream(StreamJob):
    """Keeps the latest reading per device by event time. Messages may arrive out of order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        message_types: MessageTypes = DEFAULT_MESSAGE_TYPES,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions)
        self.settings = ListenerSettings([STATUS], message_types)
        self.status = MergedTable(spark, f"{folder}/status", self._latest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Element names cannot be escaped, so a substring filter before parsing is safe.
        candidates_df = stream_df.where(col("body").contains(STATUS.entity))
        classified_df = judge_messages(
            candidates_df, self.settings, payload_of=STATUS.entity
        )
        reading = struct("status_at", "seq", "battery", "signal_level")
        return (
            STATUS.load(classified_df.where(col("outcome") == "routed"))
            .groupBy("device_id")
            .agg(F.max(reading).alias("newest"), count("*").alias("reading_count"))
        )

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        self.status.update(batch_name, batch_df)

    def result(self) -> DataFrame:
        return self.status.read().select("device_id", "newest.*", "reading_count")

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy("device_id").agg(
            F.max("newest").alias("newest"),
            F.max("reading_count").alias("reading_count"),
        )


class DropResentStream(StreamJob):
    """Deduplicates data messages by the SHA-256 of their body, keeping the first occurrence.

    Only candidate duplicates, within the batch or of an earlier message, are shuffled and
    compared. All other messages are written without a shuffle.
    """

    file_options = {"compression": "zstd"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        message_types: MessageTypes = DEFAULT_MESSAGE_TYPES,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, state_partitions)
        self.types = message_types
        self.passed = BatchTable(spark, f"{folder}/passed", self.file_options)
        self.seen = BatchIndex(self.passed, ["digest"], "seq", state_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        data_df = filter_by_type(stream_df, self.types.data).dropna(subset="body")
        return data_df.withColumn("digest", unhex(sha2("body", 256)))

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        seen_df = self.seen.look_up(batch_df, batch_name) or batch_df.limit(0)
        # A 64-bit hash is enough to find candidate duplicates; the full digest confirms them.
        batch_df, seen_df = (
            df.withColumn("_mark", xxhash64("digest")) for df in (batch_df, seen_df)
        )
        hash_counts_df = (
            batch_df.select("_mark")
            .union(seen_df.select("_mark"))
            .groupBy("_mark")
            .count()
        )
        bloom_filter = BroadcastBloomFilter(
            hash_counts_df.where(col("count") > 1).select("_mark")
        )
        (candidates_df, unique_df), (seen_candidates_df, _) = bloom_filter.split(
            batch_df
        ), bloom_filter.split(seen_df)

        first_seq_df = candidates_df.groupBy("digest").agg(F.min("seq").alias("seq"))
        new_df = candidates_df.join(
            first_seq_df.join(seen_candidates_df, "digest", "left_anti"),
            "seq",
            "left_semi",
        )
        self.passed.write(batch_name, new_df.unionByName(unique_df).drop("_mark"))

    def result(self) -> DataFrame:
        return self.passed.read().drop("digest")
