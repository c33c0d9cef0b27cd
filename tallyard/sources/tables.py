"""Input tables, each stored as ``NAME.parquet`` in a data directory, and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECEIPT_COLUMNS = (
    "receipt_id bigint, sold_at timestamp_ntz, device_id bigint, session_id bigint,"
    " pay_method string, total_cents bigint, remark string"
)

SCHEMAS = {
    "queue_messages": (
        "seq bigint, enqueued_at timestamp_ntz, conversation_id string, message_type string,"
        " body string"
    ),
    "dialog_endpoints": (
        "conversation_id string, peer_id bigint, link_kind string, opened_at timestamp_ntz,"
        " expires_at timestamp_ntz, retry_of string"
    ),
    "devices": (
        "device_id bigint, device_model string, firmware string, depot string,"
        " registered_on date, retired_on date"
    ),
    "device_sessions": (
        "session_id bigint, created_on timestamp_ntz, device_id bigint, closed_on timestamp_ntz,"
        " train_no int, cash_float decimal(10,2), stops array<string>, remark string"
    ),
    "stored_receipts": f"{RECEIPT_COLUMNS}, member_name string",
    "receipt_backup": RECEIPT_COLUMNS,
    "receipt_uploads": f"upload_no bigint, received_at timestamp_ntz, {RECEIPT_COLUMNS}",
    "receipt_corrections": (
        "change_no bigint, changed_at timestamp_ntz, change_kind string, receipt_id bigint,"
        " sold_at timestamp_ntz, new_sold_at timestamp_ntz, new_total_cents bigint"
    ),
    "period_requests": (
        "request_id bigint, device_id bigint, interval_months int, report_year int, year_part int"
    ),
    "app_log": "log_id bigint, logged_at timestamp_ntz, module_name string, log_text string",
    "split_requests": (
        "split_id bigint, table_name string, date_column string, interval_months int,"
        " split_start timestamp_ntz, split_end timestamp_ntz"
    ),
    "view_control": "view_id bigint, view_name string, interval_months int, last_date date",
    "view_members": "member_name string, view_name string, range_start date, range_end date",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message queue."""
    return read_table(spark, data_dir, "queue_messages")
