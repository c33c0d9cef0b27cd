"""Ingest queue messages into persistent tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tallyard.operators import conversations
from tallyard.operators.messages import (
    QUEUE_COLUMNS,
    ListenerSettings,
    Loader,
    judge_messages,
    filter_by_type,
    run_loader,
)
from tallyard.session import collect_bounded, with_default_settings, run_concurrently
from tallyard.sources.batches import BatchTable, MergedTable, format_batch_name
from tallyard.sources.error_log import ErrorLog
from tallyard.sources.scratch import stage, temporary_stages
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming.index import BatchIndex

VALIDATION_COLUMNS = ("outcome", "device_id", "entity", "detail", "closed_by_seq")

# Appears in the name of any batch that reprocesses the quarantine.
REPLAY_MARKER = "-replay-"

# Capped because the paths of a drain's new files are embedded in its query plan.
MAX_NEW_FILES = 1_000_000

# Batch defaults, unless overridden in the session. Concurrent file writers and shuffled hash joins
# on small partitions avoid sorts. The advisory partition size is small because most of a batch goes
# to one member table, which would otherwise be written by only one or two tasks.
BATCH_SPARK_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Small row groups limit the memory used by open writers and let a loader's files split across tasks.
MESSAGE_WRITE_OPTIONS = {"parquet.block.size": str(4 << 20)}


def dispatch_messages(
    messages: DataFrame, settings: ListenerSettings, target: BatchTable, batch_name: str
) -> DataFrame:
    """Write every loadable message to its entity's table, with all its columns and its device id.

    Messages are validated independently of their conversation. Each entity's table is a partition
    of ``target``, so all of them are written in one pass and committed atomically.
    """
    validated = judge_messages(filter_by_type(messages, settings.types.data), settings)
    routed = validated.where(col("outcome") == "routed")
    return target.write(
        batch_name, routed.select(*messages.columns, "device_id", "entity"), ["entity"]
    )


def destination() -> Column:
    """Map a message's outcome to its destination: loaded, control or quarantined."""
    outcome = col("outcome")
    return (
        when(outcome == "routed", "loaded")
        .when(outcome.isin("error", "end_dialog"), "control")
        .otherwise("quarantined")
    )


@dataclass(frozen=True)
class StoredBatch:
    """A committed batch, as passed to a listener's ``followers`` callbacks.

    ``job`` is unique across listeners, ``letters`` holds the batch's dead letters, and ``rows``
    returns the typed rows that an entity's loader produced from the batch.
    """

    name: str
    job: str
    letters: DataFrame
    rows: Callable[[str], DataFrame]

    @property
    def is_replay(self) -> bool:
        """Whether the batch reprocessed quarantined messages."""
        return REPLAY_MARKER in self.name


class Listener:
    """Consumes queue messages in batches and manages the resulting tables.

    Every message goes to exactly one table: its entity's, the control table or the quarantine.
    These are partitions of a single write, so a batch is committed atomically. Typed rows,
    conversation states and log entries are then derived from the committed batch, which is passed
    to the ``followers`` callbacks, such as those in :mod:`~tallyard.operators.live_tables`.

    An out-of-order message (one arriving after a higher ``seq``) is validated on arrival. If its
    conversation has closed by then, it is quarantined as after_close.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ListenerSettings,
        log: ErrorLog | None = None,
        followers: Sequence[Callable[[StoredBatch], None]] = (),
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.log = log or ErrorLog(spark, f"{folder}/error_log")
        self.followers = followers
        self._messages = BatchTable(spark, f"{folder}/messages", MESSAGE_WRITE_OPTIONS)
        self._files = BatchTable(spark, f"{folder}/consumed_files")
        self._tallies = MergedTable(
            spark, f"{folder}/states", conversations.merge_tallies
        )
        self._endings = BatchIndex(
            self._tallies.batches, ["conversation_id"], "ending", state_partitions
        )

    def drain(self, queue: DataFrame) -> None:
        """Consume, as one batch, all messages whose ``seq`` has not been consumed yet."""
        with temporary_stages(self.spark):
            if self._finish_last_batch():
                queue = self._unconsumed(queue)
                if queue.isEmpty():
                    return
            self.save(self._messages.next_number(), self._judged(queue), drained=True)

    def drain_files(self, path: str) -> None:
        """Drain a queue's Parquet files, reading only new or modified files."""
        file_listing = self.spark.read.load(path, "binaryFile").drop("content")
        if self._files.last():
            file_listing = file_listing.join(
                self._files.read(), file_listing.columns, "left_anti"
            )
        with temporary_stages(self.spark):
            new_files = stage(file_listing, "files")
            paths = [
                row.path
                for row in collect_bounded(new_files, MAX_NEW_FILES, "new files")
            ]
            self.drain(
                self.spark.read.schema(SCHEMAS["queue_messages"]).parquet(*paths)
            )
            if paths:
                self._files.write(self._files.next_number(), new_files)

    def replay(self) -> DataFrame:
        """Reprocess the quarantine with the current settings and return the new outcomes.

        Every dead letter is treated as if these settings had applied from the start, so adding a
        loader also releases the messages that were blocked by the ones it now accepts.
        """
        last_batch = self._finish_last_batch()
        if last_batch is None:
            raise ValueError("nothing has been consumed, so there is nothing to replay")
        # The name sorts after all existing batches and before the next numbered one.
        base_name, _, replay_count = last_batch.partition(REPLAY_MARKER)
        batch_name = (
            f"{base_name}{REPLAY_MARKER}{format_batch_name(int(replay_count or 0) + 1)}"
        )
        closed = self._tallies.read().where(col("ending.outcome") == "end_dialog")
        with temporary_stages(self.spark):
            validated = self._judged(self.quarantine())
            end_dialogs = closed.select("conversation_id", "ending.*")
            close_events = conversations.resolve_close_events(
                end_dialogs.unionByName(validated.select(end_dialogs.columns))
            )
            self._store(
                batch_name, conversations.apply_close_events(validated, close_events)
            )
        return self._messages.read([batch_name]).drop("table_name")

    def save(
        self, batch_name: str, validated: DataFrame, drained: bool = False
    ) -> None:
        """Idempotently write a batch of validated, staged messages and its derived outputs.

        Close events are computed from the narrow columns, and bodies are shuffled only for
        conversations with messages after their close event.
        """
        if not self._messages.has(batch_name):
            self._finish_last_batch()
            close_events = conversations.resolve_close_events(
                validated, self._endings.look_up(validated, batch_name)
            )
            self._store(
                batch_name,
                conversations.apply_close_events(validated, close_events),
                {"drained": drained},
            )
        elif self._messages.notes(batch_name).get("drained"):
            raise ValueError(
                f"{self.folder} was filled by drain; a stream needs its own folder"
            )
        self._derive(batch_name)

    def loaded(self, entity: str) -> DataFrame:
        """Return the messages routed to an entity's loader, with their full body and device id."""
        return _filter_by_table(self._messages.read(), f"loaded_{entity}")

    def control(self) -> DataFrame:
        """Return end-of-dialog messages, and broker errors with their error text in ``detail``."""
        return _filter_by_table(self._messages.read(), "control")

    def quarantine(self) -> DataFrame:
        """Return the full dead letters; ``outcome`` is the reason. A replay supersedes earlier ones."""
        last_replay = self._messages.last(f"*{REPLAY_MARKER}*")
        current_batches = last_replay and takewhile(
            lambda name: name >= last_replay, self._messages.backwards()
        )
        return _filter_by_table(self._messages.read(current_batches), "quarantined")

    def outcomes(self) -> DataFrame:
        """Return every consumed message with its current outcome."""
        accepted = self._messages.read().where(col("table_name") != "quarantined")
        return accepted.drop("table_name").unionByName(self.quarantine())

    def rows(self, entity: str) -> DataFrame:
        """Return the typed rows produced by an entity's loader."""
        return self._typed(entity).read()

    def states(self) -> DataFrame:
        """Return the current state of every conversation."""
        return conversations.derive_conversation_states(self._tallies.read())

    def _judged(self, messages: DataFrame) -> DataFrame:
        return stage(
            judge_messages(messages.select(*QUEUE_COLUMNS), self.settings), "judged"
        )

    def _unconsumed(self, queue: DataFrame) -> DataFrame:
        """Drop consumed messages, comparing only ``seq`` and only within the overlapping range."""
        seq = col("seq")
        (min_queue_seq,) = queue.agg(F.min(seq)).first()
        consumed = self._messages.read().where(seq >= lit(min_queue_seq)).select(seq)
        (max_consumed_seq,) = consumed.agg(F.max(seq)).first()
        if max_consumed_seq is None:
            return queue
        overlap = queue.where(seq <= max_consumed_seq)
        late_seqs = stage(
            overlap.select(seq).join(consumed, "seq", "left_anti"), "late"
        )
        return queue.where(seq > max_consumed_seq).unionByName(
            overlap.join(late_seqs, "seq", "left_semi")
        )

    def _finish_last_batch(self) -> str | None:
        """Complete the last batch's derived outputs if its run was interrupted; return its name."""
        if last_batch := self._messages.last():
            self._derive(last_batch)
        return last_batch

    def _store(
        self, batch_name: str, finalized: DataFrame, metadata: dict | None = None
    ) -> None:
        table_name = when(destination() == "loaded", concat(lit("loaded_"), "entity"))
        output_df = finalized.select(
            *QUEUE_COLUMNS,
            *VALIDATION_COLUMNS,
            destination().alias("destination"),
            table_name.otherwise(destination()).alias("table_name"),
        )
        with with_default_settings(self.spark, BATCH_SPARK_CONF):
            self._messages.write(batch_name, output_df, ["table_name"], metadata)
            self._derive(batch_name)

    def _derive(self, batch_name: str) -> None:
        if self._messages.is_applied(batch_name):
            return
        batch_df = self._messages.read([batch_name])
        # The log and tables may be shared between listeners, so the job id is unique to this write.
        job_id = f"listener-{self._messages.folder(batch_name).rpartition('=')[2]}"
        dead_letters = _filter_by_table(batch_df, "quarantined")
        stored_batch = StoredBatch(
            batch_name,
            job_id,
            dead_letters,
            lambda entity: self._typed(entity).read([batch_name]),
        )

        load_steps = [
            partial(self._load, loader)
            for loader in self.settings.loaders
            if loader.load
        ]
        steps = [
            partial(step, batch_name, batch_df)
            for step in (*load_steps, self._update_states)
        ]
        run_concurrently(
            self.spark, [*steps, partial(self._log_failures, stored_batch)]
        )
        run_concurrently(
            self.spark, [partial(callback, stored_batch) for callback in self.followers]
        )
        self._messages.mark_applied(batch_name)

    def _load(self, loader: Loader, batch_name: str, batch_df: DataFrame) -> None:
        routed = _filter_by_table(batch_df, f"loaded_{loader.entity}")
        self._typed(loader.entity).write(batch_name, run_loader(routed, loader))

    def _log_failures(self, batch: StoredBatch) -> None:
        entries = conversations.build_failure_log_entries(
            conversations.extract_close_events(batch.letters)
        )
        if batch.is_replay:
            self.log.append_missing(entries)
        else:
            self.log.append(batch.job, entries)

    def _update_states(self, batch_name: str, batch_df: DataFrame) -> None:
        aggregates = conversations.aggregate_finalized(batch_df)
        if REPLAY_MARKER not in batch_name:
            self._tallies.update(batch_name, aggregates)
            return
        # A replay adds no new messages, but it re-evaluates every failure and after_close message.
        end_dialog_event = when(col("ending.outcome") == "end_dialog", col("ending"))
        existing = self._tallies.read().withColumns(
            {"ending": end_dialog_event, "after_close_count": lit(0)}
        )
        combined = existing.unionByName(aggregates.withColumn("message_count", lit(0)))
        self._tallies.replace(batch_name, conversations.merge_tallies(combined))

    def _typed(self, entity: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/rows/{entity}")


def _filter_by_table(messages: DataFrame, table_name: str) -> DataFrame:
    return messages.where(col("table_name") == table_name).drop("table_name")
