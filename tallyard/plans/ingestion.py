"""Jobs that consume the queue, covering the listener, its loaders and error handling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyard.functions.values import coalesce_zero
from tallyard.operators import conversations, listener, loaders, writes
from tallyard.operators.listener import Listener
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.operators.messages import Loader, judge_messages
from tallyard.operators.periods import find_invalid_requests
from tallyard.plans._setting import log_with_history, receipt_table, stored
from tallyard.session import run_concurrently
from tallyard.sources.batches import BatchTable, format_batch_name
from tallyard.sources.error_log import ErrorLog
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import read_queue, read_table

OUTCOME_COLUMNS = (
    "seq",
    "conversation_id",
    "outcome",
    "device_id",
    "entity",
    "destination",
)


def dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each loadable message to the target table of its payload's loader."""
    target = BatchTable(spark, new_scratch_path(spark, "entities"))
    routed_df = listener.dispatch_messages(
        read_queue(spark, data_dir), DEVICE_SETTINGS, target, format_batch_name(0)
    )
    return routed_df.select("seq", "entity", "device_id", "body")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue and return the outcome and destination of each message."""
    return _drain_queue(spark, data_dir).outcomes().select(*OUTCOME_COLUMNS)


def ingest_loader_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue with a Sales loader that rejects any message with an unparseable sale."""
    queue_listener = _drain_queue(spark, data_dir, loaders.STRICT_SALES)
    sales_loaded = coalesce_zero("count").cast("int").alias("sales_loaded")
    outcomes_with_counts = queue_listener.outcomes().join(
        queue_listener.rows("Sales").groupBy("seq").count(), "seq", "left"
    )
    return outcomes_with_counts.select(
        "seq", "conversation_id", "outcome", sales_loaded
    )


def ingest_sales_to_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue and insert its sales into the partitioned receipt table."""
    drain_task = partial(_drain_queue, spark, data_dir, loaders.SALES)
    queue_listener, table = run_concurrently(
        spark, [drain_task, partial(receipt_table, spark, data_dir)]
    )
    sales = queue_listener.rows("Sales").withColumn("remark", lit(None).cast("string"))
    ledger = writes.append_rows(table, sales, ["seq", "sale_no"], job="queue")
    status = col("write_status").alias("status")
    return ledger.select("seq", "sale_no", "receipt_id", status, "member_name")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue, register the missing Refunds loader, and replay quarantined messages."""
    initial_listener = _drain_queue(spark, data_dir)
    old_outcomes = initial_listener.quarantine().select(
        "seq", col("outcome").alias("old_outcome")
    )
    settings_with_refunds = DEVICE_SETTINGS.with_loader(Loader("Refunds"))
    new_outcomes = Listener(
        spark, initial_listener.folder, settings_with_refunds
    ).replay()
    comparison_df = new_outcomes.withColumnRenamed("outcome", "new_outcome").join(
        old_outcomes, "seq"
    )
    return comparison_df.select(
        "seq", "conversation_id", "old_outcome", "new_outcome", "destination"
    )


def conversation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each conversation: open, closed or ended by a failure."""
    states = conversations.conversation_state(
        read_queue(spark, data_dir), DEVICE_SETTINGS
    )
    return states.drop("detail", "last_seq")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unprocessable messages to quarantine with their full body and failure reason."""
    dead_letters = conversations.find_dead_letters(
        read_queue(spark, data_dir), DEVICE_SETTINGS
    )
    return stored(dead_letters, "quarantine").drop("enqueued_at")


def error_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one error reply to the outbox for each failed conversation with a broker endpoint."""
    queue = read_queue(spark, data_dir)
    endpoints = read_table(spark, data_dir, "dialog_endpoints")
    return stored(
        conversations.error_replies(queue, DEVICE_SETTINGS, endpoints), "outbox"
    )


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listener failures and invalid split requests to the existing error log."""
    outcomes = judge_messages(read_queue(spark, data_dir), DEVICE_SETTINGS)
    failures = conversations.build_failure_log_entries(
        conversations.resolve_close_events(outcomes)
    )
    invalid_requests = find_invalid_requests(
        read_table(spark, data_dir, "split_requests")
    ).select(
        lit("split").alias("origin"),
        col("split_id").alias("source_id"),
        lit("split").alias("module_name"),
        col("reason").alias("log_text"),
    )
    log = log_with_history(
        ErrorLog(spark, new_scratch_path(spark, "error_log")), data_dir
    )
    log.append_missing(failures.unionByName(invalid_requests, allowMissingColumns=True))
    return log.read().select("origin", "source_id", "module_name", "log_text")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales from the queue and write them as typed receipt rows."""
    return stored(_load_from_queue(spark, data_dir, loaders.SALES), "sales")


def load_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sale's line items, flagging whether they sum to the sale total."""
    return stored(_load_from_queue(spark, data_dir, loaders.SALE_LINES), "sale_lines")


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load battery and signal readings from the queue and write them as typed rows."""
    return stored(_load_from_queue(spark, data_dir, loaders.STATUS), "status_readings")


def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert device-reported sessions, writing reports with a null ID to a separate table."""
    reports = stored(
        _load_from_queue(spark, data_dir, loaders.SESSIONS), "session_reports"
    )
    stored(reports.where(isnull("session_id")), "skipped_session_reports")
    merged_df = loaders.upsert_sessions(
        read_table(spark, data_dir, "device_sessions"), reports
    )
    return stored(merged_df, "device_sessions").select(
        "session_id", "created_on", "closed_on", "device_id", "origin"
    )


def merge_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest stock count for each device and article."""
    return stored(
        loaders.get_current_stock(_load_from_queue(spark, data_dir, loaders.STOCK)),
        "stock",
    )


def _drain_queue(
    spark: SparkSession, data_dir: str, loader: Loader | None = None
) -> Listener:
    settings = DEVICE_SETTINGS.with_loader(loader) if loader else DEVICE_SETTINGS
    queue_listener = Listener(spark, new_scratch_path(spark, "listener"), settings)
    queue_listener.drain(read_queue(spark, data_dir))
    return queue_listener


def _load_from_queue(spark: SparkSession, data_dir: str, loader: Loader) -> DataFrame:
    return loaders.load_entity(read_queue(spark, data_dir), DEVICE_SETTINGS, loader)
