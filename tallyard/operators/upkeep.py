"""Daily maintenance job that rolls forward and backfills a warehouse's partitioned tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, get, isnotnull, isnull, size, when

from tallyard.functions.quoting import identifier
from tallyard.functions.times import timestamp_ntz_literal
from tallyard.operators.rollover import roll_forward
from tallyard.operators.writes import append_rows
from tallyard.session import collect_bounded, run_concurrently
from tallyard.sources.period_table import PeriodTable, backup_name
from tallyard.sources.registry import MAX_FETCHED_ROWS
from tallyard.sources.warehouse import Warehouse


def run_daily_maintenance(
    warehouse: Warehouse,
    as_of: date,
    months: int | None = None,
    confirm: Callable[[PeriodTable], None] | None = None,
) -> DataFrame:
    """Roll forward every view that is due and backfill its new period from its backup table.

    All required state is in the warehouse directory. Pending backfills are read from the registry,
    so a run also recovers from an interrupted one. A failure in one view is logged and does not
    block the others. Returns the registered views with a ``status`` of not_due, rolled or failed.
    """
    rollover_df = roll_forward(warehouse, as_of, months=months, confirm=confirm)
    registry = warehouse.registry.current()
    pending_df = registry.layouts.join(registry.views, "view_name").where(
        (size("key_columns") > 0) & (get("copied", 1) <= col("last_date"))
    )
    pending_names = {
        row.view_name for row in collect_bounded(pending_df, MAX_FETCHED_ROWS, "tables")
    }
    backfilled_names = run_concurrently(
        warehouse.spark, [partial(_try_backfill, warehouse, n) for n in pending_names]
    )

    outcomes_df = rollover_df.groupBy("view_name").agg(
        bool_or(isnotnull("failure")).alias("failed")
    )
    has_failed = col("failed") | col("view_name").isin(
        list(pending_names - set(backfilled_names))
    )
    status = (
        when(has_failed, "failed").when(isnull("failed"), "not_due").otherwise("rolled")
    )
    views_df = registry.views.join(outcomes_df, "view_name", "left")
    return views_df.select(*registry.views.columns, status.alias("status"))


def backfill(table: PeriodTable) -> None:
    """Append rows from the backup table for periods added to the view since the last copy."""
    end = max(member.range_end for member in table.refresh())
    copied_start, start = table.layout.copied
    if start < end:
        time_col = col(identifier(table.date_column))
        backup_df = table.as_shown(table.warehouse.read(backup_name(table.name)))
        pending_df = backup_df.where(
            (time_col >= timestamp_ntz_literal(start))
            & (time_col < timestamp_ntz_literal(end))
        )
        append_rows(table, pending_df, table.key, job=f"backfill-{start}-{end}")
        table.commit(copied=[copied_start, end])


def _try_backfill(warehouse: Warehouse, name: str) -> str | None:
    """Backfill a table and return its name, or log the failure and return None."""
    with suppress(Exception), warehouse.logging_failures(
        "backfill", f"'{name}' not filled"
    ):
        backfill(PeriodTable.open(warehouse, name))
        return name
    return None
