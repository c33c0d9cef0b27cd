"""Tables that a listener updates incrementally with each batch.

Each is a callback for :class:`~tallyard.operators.listener.Listener`. It is called with every
committed batch, possibly more than once after a restart, and applies the batch idempotently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, struct

from tallyard.operators import conversations, loaders
from tallyard.operators.listener import StoredBatch
from tallyard.operators.writes import append_rows
from tallyard.sources.batches import BatchTable, MergedTable
from tallyard.sources.period_table import PeriodTable

# Sorts before every listener batch name.
_INITIAL_VERSION = "0"


class LiveReceipts:
    """Inserts each batch's sales through a partitioned view, whose ledger records rejected rows."""

    def __init__(self, table: PeriodTable):
        self.table = table

    def __call__(self, batch: StoredBatch) -> None:
        self.table.refresh()
        sales = batch.rows(loaders.SALES.entity)
        order_by = ["seq", "sale_no"]
        append_rows(
            self.table, self.table.as_shown(sales, *order_by), order_by, batch.job
        )

    def read(self) -> DataFrame:
        """Return the view's rows, each with its ``member_name``."""
        return self.table.rows([member.member_name for member in self.table.refresh()])


class LiveSessions:
    """Upserts each batch's session reports into a table seeded from ``initial``."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        self.initial = initial
        self.table = MergedTable(spark, folder, self._merge)

    def __call__(self, batch: StoredBatch) -> None:
        latest_reports = loaders.get_latest_reports(batch.rows(loaders.SESSIONS.entity))
        initial_sessions = self.initial.select(
            "session_id", struct("*").alias("stored")
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        self.table.replace(
            _INITIAL_VERSION, union_by_name(initial_sessions, latest_reports.limit(0))
        )
        self.table.update(
            batch.name, union_by_name(initial_sessions.limit(0), latest_reports)
        )

    def read(self) -> DataFrame:
        """Return one row per session, with the columns of ``initial``."""
        columns = {name: col("stored")[name] for name in self.initial.columns}
        columns |= {
            c: coalesce(col(c)["value"], columns[c]) for c in loaders.REPORTED_COLUMNS
        }
        columns["session_id"] = col("session_id")
        return self.table.read().select(
            *(value.alias(name) for name, value in columns.items())
        )

    @staticmethod
    def _merge(versions: DataFrame) -> DataFrame:
        latest_values = (F.max(name).alias(name) for name in loaders.REPORTED_COLUMNS)
        return versions.groupBy("session_id").agg(
            first("stored", True).alias("stored"), *latest_values
        )


class LiveStock:
    """Maintains the latest stock count for each device and SKU."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergedTable(spark, folder, loaders.merge_stock_summaries)

    def __call__(self, batch: StoredBatch) -> None:
        self.table.update(
            batch.name, loaders.summarize_stock(batch.rows(loaders.STOCK.entity))
        )

    def read(self) -> DataFrame:
        """Return the table in the format of :func:`~tallyard.operators.loaders.get_current_stock`."""
        return loaders.flatten_stock_summaries(self.table.read())


class Outbox:
    """Writes one error reply per failed conversation, with the batch in which it fails.

    ``endpoints`` is called for each batch to get the broker's current conversation endpoints.
    """

    def __init__(
        self, spark: SparkSession, folder: str, endpoints: Callable[[], DataFrame]
    ):
        self.replies = BatchTable(spark, folder)
        self.endpoints = endpoints

    def __call__(self, batch: StoredBatch) -> None:
        failures = conversations.extract_close_events(batch.letters)
        replies = conversations.build_error_replies(failures, self.endpoints())
        if batch.is_replay and self.replies.last():
            replies = replies.join(self.read(), "conversation_id", "left_anti")
        self.replies.write(batch.name, replies)

    def read(self) -> DataFrame:
        """Return all replies written so far."""
        return self.replies.read()
