"""Jobs that partition a table, publish it as a view and query it."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from tallyard.operators import periods, split
from tallyard.operators.periods import SplitSpec
from tallyard.plans._setting import (
    RECEIPTS_TABLE,
    load_receipt_members,
    create_warehouse_with_tables,
)
from tallyard.session import run_concurrently
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.registry import TableLayout
from tallyard.sources.scratch import stage
from tallyard.sources.tables import read_table
from tallyard.sources.warehouse import Warehouse

SESSION_MONTHLY_SPEC = SplitSpec(1, date(2014, 4, 22), date(2016, 5, 12))
ORDER_HALF_YEAR_SPEC = SplitSpec(6, date(1995, 4, 22), date(1997, 5, 12))

# Tables that are partitioned concurrently, as (name, key column, date column).
HALF_YEAR_TABLES = (
    ("device_sessions", "session_id", "created_on"),
    ("app_log", "log_id", "logged_at"),
    ("receipt_uploads", "receipt_id", "sold_at"),
)


class SimulatedFailure(RuntimeError):
    """Injected failure used to demonstrate that a failed publish is rolled back."""


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sessions by month, publish under the original name and return the manifest."""
    return split.manifest(
        _split_sessions(spark, data_dir, SESSION_MONTHLY_SPEC)
    ).withColumnsRenamed(
        {"first_time": "first_created_on", "last_time": "last_created_on"}
    )


def verify_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sessions by month and verify each partition against the matching backup rows."""
    table = _split_sessions(spark, data_dir, SESSION_MONTHLY_SPEC)
    return split.verify_split(
        table, table.warehouse.read(split.backup_name(table.name))
    )


def rows_left_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions excluded from the monthly split (kept only in the backup), with reasons."""
    sessions = read_table(spark, data_dir, "device_sessions")
    excluded_df = periods.rows_left_behind(sessions, "created_on", SESSION_MONTHLY_SPEC)
    return excluded_df.select("session_id", "created_on", "device_id", "reason")


def split_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by half-year from April and return order count and revenue per partition."""
    warehouse = create_warehouse_with_tables(spark, data_dir, "orders")
    table = split.split_table(
        warehouse, "orders", ["o_orderkey"], "o_orderdate", ORDER_HALF_YEAR_SPEC
    )
    price_cents = F.round(col("o_totalprice") * 100).try_cast("long")
    report = split.manifest(table, revenue_cents=price_cents)
    return report.select("member_name", "row_count", "revenue_cents")


def split_tables_or_roll_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition three tables concurrently, rolling back any table with a key violation."""
    warehouse = create_warehouse_with_tables(
        spark, data_dir, *(name for name, _, _ in HALF_YEAR_TABLES)
    )
    spec = SplitSpec(6, date(2014, 4, 1), date(2016, 10, 1))
    split_tasks = [
        partial(_split_and_report, warehouse, spec, *table_args)
        for table_args in HALF_YEAR_TABLES
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, split_tasks))


def publish_with_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed publish of the partitioned log, then publish it successfully.

    Returns stats for the data visible under the log's name after each attempt, and for the backup.
    """
    name = "app_log"
    spec = SplitSpec(6, date(2014, 4, 1), date(2016, 4, 1))
    warehouse = create_warehouse_with_tables(spark, data_dir, name)
    layout = TableLayout(
        name, f"{name}_members", ["log_id"], "logged_at", ranges_hold=True
    )
    staged_table = split.stage_split(warehouse, warehouse.read(name), layout, spec)
    view_query = staged_table.view_query(spec.members(name))

    with suppress(SimulatedFailure):
        split.publish_with_backup(warehouse, name, view_query, confirm=_inject_failure)
    stats_after_failure = stage(_collect_log_stats(warehouse, "after_failure", name))
    split.publish_with_backup(warehouse, name, view_query)
    stats_after_publish = (
        _collect_log_stats(warehouse, "after_publish", n) for n in (name, f"{name}_bck")
    )
    return reduce(DataFrame.unionByName, stats_after_publish, stats_after_failure)


def union_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a member table for each receipt partition and read them all through a union view."""
    warehouse = Warehouse.scratch(spark)
    members = load_receipt_members(spark, data_dir)
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    layout = TableLayout(
        RECEIPTS_TABLE,
        f"{RECEIPTS_TABLE}_members",
        ["receipt_id"],
        "sold_at",
        ranges_hold=False,
    )
    member_tables = split.create_member_tables(
        PeriodTable.stage(warehouse, layout, receipts, members), members
    )
    return split.union_view(
        warehouse, RECEIPTS_TABLE, member_tables, receipts.drop("member_name").schema
    )


def read_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sessions by quarter and read a 4.5-month range, pruned to two partitions."""
    table = _split_sessions(
        spark, data_dir, SplitSpec(3, date(2014, 2, 1), date(2016, 8, 1))
    )
    sessions_in_range = split.read_range(
        table, datetime(2015, 3, 15, 12), datetime(2015, 8, 1)
    )
    return sessions_in_range.select(
        "session_id", "created_on", "device_id", "train_no", "member_name"
    )


def _split_sessions(spark: SparkSession, data_dir: str, spec: SplitSpec) -> PeriodTable:
    warehouse = create_warehouse_with_tables(spark, data_dir, "device_sessions")
    return split.split_table(
        warehouse, "device_sessions", ["session_id"], "created_on", spec
    )


def _split_and_report(
    warehouse: Warehouse, spec: SplitSpec, name: str, key_column: str, date_column: str
) -> DataFrame:
    try:
        table = split.split_table(warehouse, name, [key_column], date_column, spec)
        status, bad_rows, member_count = "published", 0, len(table.stored_members())
    except split.KeyViolationError as violation:
        status, bad_rows, member_count = "rolled_back", violation.bad_rows, 0
    backup_name = split.backup_name(name)
    backup_rows = (
        warehouse.read(backup_name).count() if warehouse.exists(backup_name) else None
    )
    return warehouse.read(name).select(
        lit(name).alias("table_name"),
        lit(status).alias("status"),
        lit(bad_rows).cast("long").alias("bad_rows"),
        lit(member_count).alias("member_count"),
        count("*").alias("visible_rows"),
        lit(backup_rows).cast("long").alias("backup_rows"),
    )


def _inject_failure() -> None:
    raise SimulatedFailure("this publication is only a rehearsal")


def _collect_log_stats(warehouse: Warehouse, stage_name: str, name: str) -> DataFrame:
    return warehouse.read(name).select(
        lit(stage_name).alias("stage"),
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        coalesce(F.sum(length("log_text")), lit(0)).alias("text_chars"),
    )
