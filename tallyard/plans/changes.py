"""Jobs that modify rows in the partitioned receipt table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyard.operators import maintenance, reshape, rollover, writes
from tallyard.operators.writes import has_status
from tallyard.plans._setting import TODAY, receipt_table, create_warehouse_with_registry
from tallyard.sources.tables import read_table

# Columns that uniquely identify a stored row.
RECEIPT_LOCATION_COLUMNS = ["receipt_id", "sold_at", "member_name"]


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the uploads through the view and return the write status of each."""
    table = receipt_table(spark, data_dir)
    uploads = _read_uploads(spark, data_dir)
    return _select_write_statuses(
        writes.append_rows(table, uploads, ["upload_no"], job="uploads")
    )


def roll_and_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the uploads, roll the view forward, and retry rows that had no matching partition."""
    warehouse = create_warehouse_with_registry(spark, data_dir)
    table = receipt_table(spark, data_dir, warehouse)
    writes.append_rows(
        table, _read_uploads(spark, data_dir), ["upload_no"], job="uploads"
    )
    rollover.roll_forward(
        warehouse, TODAY, view_name=table.name, months=rollover.DEFAULT_INTERVAL_MONTHS
    )
    return _select_write_statuses(
        writes.retry_rows_without_period(table, "uploads", ["upload_no"], job="retry")
    )


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest upload per key and return the table with each row's origin."""
    table = receipt_table(spark, data_dir)
    uploads = _read_uploads(spark, data_dir)
    ledger = writes.upsert_rows(table, uploads, ["upload_no"], job="uploads")
    upserted_df = ledger.where(has_status("inserted", "updated")).select(
        *RECEIPT_LOCATION_COLUMNS, "write_status"
    )
    origin = coalesce("write_status", lit("kept")).alias("origin")
    receipts = table.rows().join(upserted_df, RECEIPT_LOCATION_COLUMNS, "left")
    return receipts.select(
        *RECEIPT_LOCATION_COLUMNS, "device_id", "pay_method", "total_cents", origin
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply back-office updates and deletes, and return the table with the effect on each row."""
    table = receipt_table(spark, data_dir)
    corrections = read_table(spark, data_dir, "receipt_corrections")
    ledger = writes.apply_corrections(table, corrections, job="corrections")
    updated_df = writes.get_corrected_rows(table, ledger).select(
        *RECEIPT_LOCATION_COLUMNS, lit("updated").alias("effect")
    )
    rejected_df = ledger.where(has_status("no_period", "duplicate_key"))
    effects = updated_df.union(
        rejected_df.select(*RECEIPT_LOCATION_COLUMNS, lit("refused"))
    )
    receipts = (
        table.rows()
        .join(effects, RECEIPT_LOCATION_COLUMNS, "left")
        .fillna({"effect": "kept"})
    )
    return receipts.select(*RECEIPT_LOCATION_COLUMNS, "total_cents", "effect")


def evolve_view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename one column and add another, insert uploads with the new schema, and return all rows."""
    table = receipt_table(spark, data_dir)
    reshape.evolve_columns(
        table, rename={"remark": "note"}, add="received_at timestamp_ntz"
    )
    uploads = _read_uploads(spark, data_dir).withColumnRenamed("remark", "note")
    writes.append_rows(table, uploads, ["upload_no"], job="uploads")
    receipts = table.rows(member.member_name for member in table.members())
    return receipts.select(
        *RECEIPT_LOCATION_COLUMNS, *receipts.drop(*RECEIPT_LOCATION_COLUMNS).columns
    )


def append_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the uploads, compact the resulting small files, and return per-partition stats."""
    table = receipt_table(spark, data_dir)
    writes.append_rows(
        table, _read_uploads(spark, data_dir), ["upload_no"], job="uploads"
    )
    compacted_members = maintenance.compact_members(table, job="after-uploads")
    return maintenance.get_member_file_stats(table).select(
        "member_name",
        col("member_name").isin(compacted_members).alias("compacted"),
        "row_count",
        "write_count",
    )


def refile_misplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced receipts to the correct partitions and return all rows with ``moved_from``."""
    table = receipt_table(spark, data_dir)
    ledger = maintenance.relocate_misplaced_rows(table, job="repair")
    moved_df = (
        ledger.where(has_status("moved"))
        .select("receipt_id", "sold_at", "home_member", "member_name")
        .toDF(*RECEIPT_LOCATION_COLUMNS, "moved_from")
    )
    receipts = table.rows().join(moved_df, RECEIPT_LOCATION_COLUMNS, "left")
    return receipts.select(
        *RECEIPT_LOCATION_COLUMNS, "device_id", "total_cents", "moved_from"
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_uploads")


def _select_write_statuses(ledger: DataFrame) -> DataFrame:
    status = col("write_status").alias("status")
    return ledger.select("upload_no", "receipt_id", "sold_at", status, "member_name")
