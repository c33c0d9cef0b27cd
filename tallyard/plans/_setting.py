"""Shared job setup: the snapshot date and helpers for loading the back-office tables."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.calendar import Member
from tallyard.operators.split import import_table
from tallyard.session import create_local_df
from tallyard.sources.batches import BatchTable, format_batch_name
from tallyard.sources.error_log import ErrorLog
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.registry import get_view_members
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import SCHEMAS, read_table, table_path
from tallyard.sources.warehouse import Warehouse

# The tables are a snapshot taken at the start of this day.
TODAY = date(2016, 7, 22)
NOW = datetime.combine(TODAY, time())

RECEIPTS_TABLE = "stored_receipts"


def create_warehouse_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse with the given input tables attached as regular tables."""
    warehouse = Warehouse.scratch(spark)
    for name in table_names:
        warehouse.attach(
            name, table_path(data_dir, name), read_table(spark, data_dir, name).schema
        )
    return warehouse


def create_warehouse_with_registry(
    spark: SparkSession, data_dir: str, views: bool = True
) -> Warehouse:
    """Create a scratch warehouse and register the input members and, optionally, their views."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.registry.edit() as registry:
        registry.members = read_table(spark, data_dir, "view_members")
        if views:
            registry.views = read_table(spark, data_dir, "view_control")
    return warehouse


def load_receipt_members(spark: SparkSession, data_dir: str) -> list[Member]:
    """Load the members of the receipt view."""
    return get_view_members(read_table(spark, data_dir, "view_members"), RECEIPTS_TABLE)


def receipt_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> PeriodTable:
    """Import the stored receipts as a partitioned table, keeping each row in its source member."""
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    return _import_receipts(warehouse or Warehouse.scratch(spark), data_dir, receipts)


def create_rollover_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the registry and an empty receipt view, as rollover reads no rows.

    The schemas of the other views are unknown here, so those views exist only in the registry.
    """
    warehouse = create_warehouse_with_registry(spark, data_dir)
    _import_receipts(
        warehouse, data_dir, create_local_df(spark, [], SCHEMAS[RECEIPTS_TABLE])
    )
    return warehouse


def log_with_history(log: ErrorLog, data_dir: str) -> ErrorLog:
    """Seed the log with entries from previous runs."""
    history_df = read_table(log.spark, data_dir, "app_log")
    log.append(
        "history", history_df.selectExpr("*", "'old' AS origin", "log_id AS source_id")
    )
    return log


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the first batch of a new output table and read it back."""
    spark = df.sparkSession
    return BatchTable(spark, new_scratch_path(spark, name)).write(
        format_batch_name(0), df
    )


def _import_receipts(
    warehouse: Warehouse, data_dir: str, receipts: DataFrame
) -> PeriodTable:
    members = load_receipt_members(warehouse.spark, data_dir)
    return import_table(
        warehouse, RECEIPTS_TABLE, ["receipt_id"], "sold_at", receipts, members
    )
