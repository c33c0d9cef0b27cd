"""Operational monitoring reports for the message queue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.operators import (
    conversations,
    logs,
    messages,
    queue_health,
    risk,
    sketches,
)
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.plans._setting import NOW, TODAY
from tallyard.sources.scratch import new_scratch_path, stage
from tallyard.sources.tables import read_queue, read_table


def poison_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive failures, which indicate poison messages."""
    runs = queue_health.poison_runs(_judged(spark, data_dir), least_length=5)
    return runs.withColumnRenamed("trip_seq", "fifth_seq")


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly message failure rates by firmware and link type."""
    data_messages = messages.filter_by_type(
        read_queue(spark, data_dir), DEVICE_SETTINGS.types.data
    )
    return queue_health.failure_rates(
        messages.judge_messages(data_messages, DEVICE_SETTINGS),
        read_table(spark, data_dir, "dialog_endpoints"),
        read_table(spark, data_dir, "devices"),
    ).drop("loader_failed")


def top_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent broker error codes per month."""
    errors = messages.parse_errors(read_table(spark, data_dir, "queue_messages"))
    return queue_health.top_error_codes(errors, places=5)


def error_storm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when the broker error count exceeded three times its trailing four-week median."""
    return queue_health.error_storm_days(read_table(spark, data_dir, "queue_messages"))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one week in each device's message activity."""
    return queue_health.device_silences(
        _read_messages_with_valid_device_id(spark, data_dir), NOW, timedelta(weeks=1)
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that send at least 0.4% of data messages, with approximate counts."""
    return sketches.find_heavy_hitters(
        _read_messages_with_valid_device_id(spark, data_dir),
        share=0.004,
        tolerance=0.001,
    )


def conversation_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent conversations, for listener capacity planning."""
    return queue_health.conversation_peaks(
        read_table(spark, data_dir, "queue_messages")
    )


def stale_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations that expired without being closed and need cleanup."""
    endpoints = read_table(spark, data_dir, "dialog_endpoints")
    return conversations.stale_conversations(endpoints, _judged(spark, data_dir), NOW)


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each conversation to its first attempt, with message totals for the retry chain."""
    endpoints = read_table(spark, data_dir, "dialog_endpoints")
    return conversations.resolve_retry_chains(
        endpoints, read_table(spark, data_dir, "queue_messages")
    )


def sample_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, unbiased sample of 20 dead letters per reason for manual review."""
    dead_letters = conversations.find_dead_letters(
        read_queue(spark, data_dir), DEVICE_SETTINGS
    )
    population = stage(dead_letters.select("seq", "conversation_id", "reason"))
    sample = conversations.sample_dead_letters(population, per_reason=20)
    return sample.select("seq", "conversation_id", "reason", "group_size", "weight")


def predict_conversation_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure risk model on conversations opened before June 2016 and score later ones."""
    features_df = risk.build_conversation_features(
        read_table(spark, data_dir, "dialog_endpoints"),
        read_table(spark, data_dir, "devices"),
    )
    close_events = conversations.resolve_close_events(_judged(spark, data_dir))
    labeled_df = stage(risk.label_failures(features_df, close_events))
    is_training = col("opened_at") < date(2016, 6, 1)
    model_path = new_scratch_path(spark, "risk_model")
    risk.train_risk_model(labeled_df.where(is_training), model_path)
    scored_df = risk.score_risk(labeled_df.where(~is_training), model_path)
    return scored_df.select("conversation_id", "failed", "risk")


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates per module from the error log."""
    return logs.extract_log_templates(read_table(spark, data_dir, "app_log"))


def cluster_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log entries by likely cause, flagging causes first seen in the last 30 days."""
    log_df = read_table(spark, data_dir, "app_log")
    return logs.cluster_log_messages(log_df, new_since=TODAY - timedelta(days=30))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.judge_messages(read_queue(spark, data_dir), DEVICE_SETTINGS)


def _read_messages_with_valid_device_id(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return messages.extract_device_id(read_queue(spark, data_dir)).where(
        "id_status = 'ok'"
    )
