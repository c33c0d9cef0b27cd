"""Jobs that manage the lifecycle of partitioned views: rollover, repartitioning and archival."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyard.functions.values import coalesce_zero
from tallyard.operators import maintenance, reshape, rollover, split, upkeep, writes
from tallyard.operators.periods import SplitSpec
from tallyard.operators.rollover import DEFAULT_INTERVAL_MONTHS
from tallyard.plans._setting import (
    RECEIPTS_TABLE,
    TODAY,
    log_with_history,
    receipt_table,
    create_warehouse_with_registry,
    create_rollover_warehouse,
    create_warehouse_with_tables,
)
from tallyard.plans.splits import ORDER_HALF_YEAR_SPEC, SimulatedFailure
from tallyard.session import run_concurrently, create_local_df
from tallyard.sources.period_table import PeriodTable, backup_name
from tallyard.sources.registry import members_to_df
from tallyard.sources.scratch import stage
from tallyard.sources.tables import read_table, table_path
from tallyard.sources.warehouse import Warehouse

RETENTION_MONTHS = 18

# Date range copied by the initial split of the receipt table; the end is exclusive.
RECEIPTS_COPIED_RANGE = (date(2013, 7, 1), date(2015, 7, 1))

# Tables covered by daily maintenance, as (name, key columns, date column).
QUARTERLY_TABLES = (
    ("device_sessions", ["session_id"], "created_on"),
    ("dialog_endpoints", ["conversation_id"], "opened_at"),
    ("receipt_corrections", ["change_no"], "changed_at"),
)


def roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next six-month partition to each due view and return the updated registry."""
    warehouse = create_rollover_warehouse(spark, data_dir)
    added_members = rollover.roll_forward(
        warehouse, TODAY, months=DEFAULT_INTERVAL_MONTHS
    )
    registry = warehouse.registry.current()
    return (
        registry.views.join(
            added_members.select("view_id", "member_name"), "view_id", "left"
        )
        .join(registry.members.groupBy("view_name").count(), "view_name", "left")
        .select(
            "view_id",
            "view_name",
            col("member_name").alias("new_member"),
            "last_date",
            coalesce_zero("count").alias("member_count"),
        )
    )


def roll_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on missed rollovers in one run and return each six-month partition added."""
    warehouse = create_rollover_warehouse(spark, data_dir)
    return rollover.roll_forward(
        warehouse, TODAY, months=DEFAULT_INTERVAL_MONTHS, catch_up=True
    ).select(
        "view_id",
        col("period_no").alias("round_no"),
        "period_start",
        "period_end",
        "member_name",
        "existed",
    )


def roll_unattended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition three tables and run three days of maintenance, injecting a failure on day two.

    To simulate a new process, each run uses its own catalog database and receives only the
    warehouse root path.
    """
    initial_warehouse = create_warehouse_with_tables(
        spark, data_dir, *(name for name, _, _ in QUARTERLY_TABLES)
    )
    spec = SplitSpec(3, date(2014, 1, 1), date(2016, 7, 1))
    split_tasks = [
        partial(split.split_table, initial_warehouse, *table_args, spec)
        for table_args in QUARTERLY_TABLES
    ]
    run_concurrently(
        spark,
        [*split_tasks, partial(log_with_history, initial_warehouse.log, data_dir)],
    )

    reports = []
    for day, failing_table in ((20, None), (21, "dialog_endpoints"), (22, None)):
        warehouse = Warehouse.scratch(spark, initial_warehouse.root)
        today = date(2016, 6, day)
        statuses = upkeep.run_daily_maintenance(
            warehouse,
            today,
            DEFAULT_INTERVAL_MONTHS,
            partial(_inject_failure_for_table, failing_table),
        )
        reports.append(stage(_build_maintenance_report(warehouse, today, statuses)))
    return reduce(DataFrame.unionByName, reports)


def provision_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-create receipt partitions through the end of 2017 and list all partitions."""
    table = receipt_table(
        spark, data_dir, create_warehouse_with_registry(spark, data_dir, views=False)
    )
    target_members = SplitSpec(
        DEFAULT_INTERVAL_MONTHS, date(2015, 7, 1), date(2018, 1, 1)
    ).members(table.name)
    new_member_names = [
        member.member_name
        for member in rollover.provision_periods(table, target_members)
    ]
    member_name_col = col("member_name")
    return (
        members_to_df(spark, table.members())
        .where(member_name_col.isin(table.stored_members()))
        .join(table.rows().groupBy("member_name").count(), "member_name", "left")
        .select(
            "member_name",
            "range_start",
            "range_end",
            member_name_col.isin(new_member_names).alias("is_new"),
            coalesce_zero("count").alias("row_count"),
        )
    )


def split_roll_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders, roll the view forward, and backfill the new partition from the backup."""
    warehouse = create_warehouse_with_tables(spark, data_dir, "orders")
    table = split.split_table(
        warehouse, "orders", ["o_orderkey"], "o_orderdate", ORDER_HALF_YEAR_SPEC
    )
    rollover.roll_forward(warehouse, date(1997, 9, 21), view_name="orders")
    backup_df = warehouse.read(backup_name("orders"))
    ledger = writes.append_rows(table, backup_df, ["o_orderkey"], job="backfill")
    return (
        split.manifest(table)
        .join(ledger.groupBy("member_name").count(), "member_name", "left")
        .select(
            "member_name",
            "period_start",
            "period_end",
            "row_count",
            coalesce_zero("count").alias("backfilled_rows"),
        )
    )


def resplit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition receipts by quarter and report how rows moved from old to new partitions."""
    return maintenance.repartition_table(
        receipt_table(spark, data_dir), 3, ["total_cents"]
    )


def undo_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the receipt view and its remaining backup rows into one table and return it."""
    warehouse = receipt_table(spark, data_dir).warehouse
    backup_source = "receipt_backup"
    schema = read_table(spark, data_dir, backup_source).schema
    warehouse.attach(
        backup_name(RECEIPTS_TABLE), table_path(data_dir, backup_source), schema
    )
    return reshape.undo_split(warehouse, RECEIPTS_TABLE, RECEIPTS_COPIED_RANGE)


def retire_old_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive receipt partitions past retention and return live and archived row counts."""
    table = receipt_table(spark, data_dir)
    archive = maintenance.archive_old_periods(table, TODAY, RETENTION_MONTHS)
    tables_by_state = {"live": table, "archived": archive}
    member_states = [
        (m.member_name, state)
        for state, period_table in tables_by_state.items()
        for m in period_table.members()
    ]
    live_counts = table.rows().groupBy("member_name").agg(count("*").alias("live_rows"))
    archived_totals = (
        archive.rows()
        .groupBy("member_name")
        .agg(
            count("*").alias("archived_rows"),
            F.sum("total_cents").alias("archived_cents"),
        )
    )
    return (
        create_local_df(spark, member_states, "member_name string, state string")
        .join(live_counts, "member_name", "left")
        .join(archived_totals, "member_name", "left")
        .fillna(0)
    )


def _inject_failure_for_table(name: str | None, table: PeriodTable) -> None:
    if table.name == name:
        raise SimulatedFailure("this roll is only a rehearsal")


def _build_maintenance_report(
    warehouse: Warehouse, today: date, statuses: DataFrame
) -> DataFrame:
    registry = warehouse.registry.current()
    tables = (PeriodTable.open(warehouse, name) for name, _, _ in QUARTERLY_TABLES)
    view_dfs = (
        table.view().select(lit(table.name).alias("view_name")) for table in tables
    )
    failures = warehouse.log.read().where(col("origin") == "rollover")
    metric_sources = {
        "member_count": registry.members.select("view_name"),
        "visible_rows": reduce(DataFrame.union, view_dfs),
        "logged_failures": failures.select(col("detail").alias("view_name")),
    }
    tagged_dfs = (
        df.withColumn("figure", lit(metric)) for metric, df in metric_sources.items()
    )
    count_exprs = (
        count_if(col("figure") == metric).alias(metric) for metric in metric_sources
    )
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("view_name").agg(*count_exprs)
    report = statuses.join(counts, "view_name").withColumn("run_day", lit(today))
    return report.select("run_day", "view_name", "status", "last_date", *metric_sources)
