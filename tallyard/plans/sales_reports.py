"""Exact and approximate sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.calendar import register_sql_functions
from tallyard.operators import sketches, takings
from tallyard.operators.loaders import DEVICE_SETTINGS, SALES, load_entity
from tallyard.operators.takings import RECEIPT_KEY
from tallyard.plans._setting import RECEIPTS_TABLE, load_receipt_members, stored
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import read_queue, read_table

MIDNIGHT_GAP_TAKINGS_SQL = """
    SELECT start_date, end_date, count(*) AS receipt_count,
        coalesce(sum(total_cents), 0) AS total_cents,
        count_if(sold_at > end_date) AS lost_count,
        coalesce(sum(total_cents) FILTER (WHERE sold_at > end_date), 0) AS lost_cents
    FROM {receipts} JOIN LATERAL period_lookup(3, sold_at)
    GROUP BY start_date, end_date
"""


def period_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count, revenue and selling days for each requested device and period."""
    requests = read_table(spark, data_dir, "period_requests")
    return takings.period_statements(
        requests, read_table(spark, data_dir, RECEIPTS_TABLE)
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up depot revenue by month, quarter, half-year and year, with period-over-period change."""
    devices = read_table(spark, data_dir, "devices")
    return takings.period_rollup(read_table(spark, data_dir, RECEIPTS_TABLE), devices)


def midnight_gap_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue missed per quarter when a report ends at 00:00:00 on the last day."""
    register_sql_functions(spark)
    return spark.sql(
        MIDNIGHT_GAP_TAKINGS_SQL, receipts=read_table(spark, data_dir, RECEIPTS_TABLE)
    )


def session_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per session (work shift), including receipts stored in another partition."""
    sessions = read_table(spark, data_dir, "device_sessions")
    return takings.session_takings(
        sessions, read_table(spark, data_dir, RECEIPTS_TABLE)
    )


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the uploads that arrive for each receipt partition after its period has ended."""
    uploads = _read_deduplicated_uploads(spark, data_dir)
    return takings.late_uploads(uploads, load_receipt_members(spark, data_dir))


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile queued sales against stored receipts by month."""
    sales = load_entity(read_queue(spark, data_dir), DEVICE_SETTINGS, SALES)
    return takings.reconcile_sales(sales, read_table(spark, data_dir, RECEIPTS_TABLE))


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and sessions per period by merging stored monthly sketches."""
    monthly_sketches = sketches.monthly_sketches(
        read_table(spark, data_dir, RECEIPTS_TABLE),
        "sold_at",
        approx_devices="device_id",
        approx_sessions="session_id",
    )
    return sketches.estimate_period_distinct_counts(
        stored(monthly_sketches, "monthly_sketches")
    )


def approx_upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale-to-upload lag percentiles to show how long old partitions must stay writable."""
    return sketches.estimate_upload_lag_percentiles(
        _read_deduplicated_uploads(spark, data_dir)
    )


def approx_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which uploads may already exist, using a Bloom filter of the stored receipt keys."""
    bloom_filter = sketches.StoredBloomFilter(
        spark, new_scratch_path(spark, "key_screen"), RECEIPT_KEY
    )
    bloom_filter.build(read_table(spark, data_dir, RECEIPTS_TABLE))
    uploads = (
        _read_deduplicated_uploads(spark, data_dir)
        .select("upload_no", *RECEIPT_KEY)
        .dropna()
    )
    return bloom_filter.screen(uploads, spread_by=["upload_no"])


def _read_deduplicated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploads deduplicated by ``upload_no``. Duplicates are identical, so any can be kept."""
    return read_table(spark, data_dir, "receipt_uploads").dropDuplicates(["upload_no"])
