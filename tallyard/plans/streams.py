"""Streaming jobs, run by replaying a table in several batches with a restart between them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    length,
    lit,
    to_date,
)

from tallyard.functions.values import NULL_PLACEHOLDER, total
from tallyard.operators import live_tables
from tallyard.operators.loaders import DEVICE_SETTINGS, LIVE_SETTINGS
from tallyard.plans._setting import log_with_history, receipt_table
from tallyard.plans.ingestion import OUTCOME_COLUMNS
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import read_queue, read_table
from tallyard.streaming import ingest, monitors, uploads
from tallyard.streaming.feed import play_back
from tallyard.streaming.job import StreamJob


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listener as a stream and return the outcome of each message."""
    job = _create_stateful_job(ingest.ListenerStream, spark, DEVICE_SETTINGS)
    return _replay_queue(job, data_dir).select(*OUTCOME_COLUMNS)


def stream_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update receipts, sessions, stock, outbox and log on each batch, then summarize them."""
    table = receipt_table(spark, data_dir)
    base_path = new_scratch_path(spark, "live")
    read = partial(read_table, spark, data_dir)
    log = log_with_history(table.warehouse.log, data_dir)
    receipts = live_tables.LiveReceipts(table)
    sessions = live_tables.LiveSessions(
        spark, f"{base_path}/sessions", read("device_sessions")
    )
    stock = live_tables.LiveStock(spark, f"{base_path}/stock")
    outbox = live_tables.Outbox(
        spark, f"{base_path}/outbox", partial(read, "dialog_endpoints")
    )
    sinks = [receipts, sessions, stock, outbox]
    _replay_queue(
        _create_stateful_job(ingest.ListenerStream, spark, LIVE_SETTINGS, log, sinks),
        data_dir,
    )

    month = date_format(to_date("created_on"), "yyyy-MM")
    summaries = [
        _summarize_table(
            "receipts", receipts.read(), "member_name", total("total_cents")
        ),
        _summarize_table("sessions", sessions.read(), month, count("closed_on")),
        _summarize_table("stock", stock.read(), "sku", total("qty")),
        _summarize_table(
            "outbox", outbox.read(), "error_code", count_distinct("peer_id")
        ),
        _summarize_table("log", log.read(), "module_name", count("log_text")),
    ]
    return reduce(DataFrame.unionByName, summaries)


def stream_conversation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the state of each conversation as messages arrive."""
    job = _create_stateful_job(ingest.ConversationStateStream, spark, DEVICE_SETTINGS)
    return _replay_queue(job, data_dir).drop("ended_at", "detail")


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status reading per device, even when readings arrive out of order."""
    return _replay_queue(
        _create_stateful_job(ingest.DeviceStatusStream, spark), data_dir
    )


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate data messages by dropping bodies that devices resend."""
    deduplicated_df = _replay_queue(
        _create_stateful_job(ingest.DropResentStream, spark), data_dir
    )
    body_chars = length("body").alias("body_chars")
    return deduplicated_df.select("seq", "conversation_id", "enqueued_at", body_chars)


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count messages, bytes and late arrivals per hour and outcome."""
    job = monitors.HourlyOutcomesStream(
        spark, new_scratch_path(spark, "hours"), DEVICE_SETTINGS
    )
    return _replay_queue(job, data_dir)


def stream_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each broker error with its conversation's messages from the previous ten minutes."""
    job = monitors.ErrorContextStream(spark, new_scratch_path(spark, "error_context"))
    return play_back(
        job, read_table(spark, data_dir, "queue_messages").drop("body"), "seq"
    )


def stream_append_and_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming uploads, creating each half-year partition shortly before it is needed."""
    job = uploads.AppendAndRollStream(receipt_table(spark, data_dir), "uploads")
    ledger_df = _replay_uploads(job, data_dir)
    return ledger_df.select(
        "upload_no", col("write_status").alias("status"), "member_name"
    )


def stream_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue per payment method, handling late and duplicate uploads."""
    return _replay_uploads(
        _create_stateful_job(uploads.PeriodTotalsStream, spark), data_dir
    )


def _create_stateful_job(
    kind: type[StreamJob], spark: SparkSession, *arguments: object
) -> StreamJob:
    """Create a job in a new folder. State is short-lived, so one partition per core is enough."""
    num_cores = spark.sparkContext.defaultParallelism
    return kind(
        spark,
        new_scratch_path(spark, kind.__name__),
        *arguments,
        state_partitions=num_cores,
    )


def _summarize_table(
    name: str, df: DataFrame, group_key: Column | str, amount: Column
) -> DataFrame:
    group_cols = lit(name).alias("live_table"), coalesce(
        group_key, lit(NULL_PLACEHOLDER)
    ).alias("group_name")
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), amount.alias("amount")
    )


def _replay_queue(job: StreamJob, data_dir: str) -> DataFrame:
    return play_back(job, read_queue(job.spark, data_dir), "seq")


def _replay_uploads(job: StreamJob, data_dir: str) -> DataFrame:
    return play_back(
        job, read_table(job.spark, data_dir, "receipt_uploads"), "upload_no"
    )
