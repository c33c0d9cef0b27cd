"""Provision the next period of partitioned views ahead of time.

The date is always passed in rather than read from the clock, so runs can be repeated or simulated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    when,
)

from tallyard.functions import calendar
from tallyard.functions.calendar import Member
from tallyard.operators.periods import validate_period_width
from tallyard.session import collect_bounded, run_concurrently, create_local_df
from tallyard.sources.period_table import PeriodTable, collect_member_names
from tallyard.sources.registry import (
    MAX_FETCHED_ROWS,
    MAX_MEMBERS,
    Snapshot,
    parse_view_entry,
)
from tallyard.sources.scratch import stage
from tallyard.sources.warehouse import Warehouse

LEAD_DAYS = 10
DEFAULT_INTERVAL_MONTHS = 6


def due_views(
    views_df: DataFrame, as_of: date, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Return views whose ``last_date`` is fewer than ``lead_days`` ahead, adding ``days_left``."""
    days_left = datediff("last_date", lit(as_of))
    return views_df.withColumn("days_left", days_left).where(
        col("days_left") < lead_days
    )


def next_period(due_df: DataFrame, months: int | None = None) -> DataFrame:
    """Add the width, bounds and name of the period that starts in the month after ``last_date``.

    If ``months`` is omitted, each view uses its registered width, defaulting to six months.
    """
    return _generate_next_periods(due_df, _resolve_interval_months(months), lit(1))


def get_catch_up_periods(
    due_df: DataFrame, target_date: date, months: int | None = None
) -> DataFrame:
    """Like :func:`next_period`, but return one row per period needed to cover ``target_date``."""
    width = _resolve_interval_months(months)
    missing_months = calendar.date_to_month_index(target_date) - calendar.month_index(
        "last_date"
    )
    return _generate_next_periods(
        due_df, width, count_periods_needed(missing_months, width)
    )


def count_periods_needed(missing_months: Column, width: Column | int) -> Column:
    """Return the number of periods needed to cover ``missing_months``, with a minimum of one."""
    return greatest(ceil(missing_months / width), lit(1)).cast("int")


def roll_forward(
    warehouse: Warehouse,
    as_of: date,
    lead_days: int = LEAD_DAYS,
    view_name: str | None = None,
    months: int | None = None,
    catch_up: bool = False,
    confirm: Callable[[PeriodTable], None] | None = None,
) -> DataFrame:
    """Add the next member to every due view, or only to ``view_name``, and update the registry.

    Each view gets one period no matter how overdue it is; with ``catch_up``, periods are added
    until it is no longer due. Members that are already registered are reused. The registry is
    written last, so an interrupted run leaves it unchanged and is safe to retry.

    ``confirm`` is an optional callback that validates each stored table after its new members are
    added. A table that fails during or before validation is rolled back and logged; all other views
    still advance.

    Returns the due periods with ``period_no``, an ``existed`` flag for reused members, and a
    ``failure`` message for periods that could not be added.
    """
    horizon = as_of + timedelta(days=lead_days)
    with warehouse.logging_failures("rollover", f"roll as of {as_of} undone"):
        snapshot = warehouse.registry.current()
        due_df = due_views(snapshot.views, as_of, lead_days)
        if view_name is not None:
            due_df = due_df.where(col("view_name") == view_name)
        periods_df = (
            get_catch_up_periods(due_df, horizon, months)
            if catch_up
            else next_period(due_df, months)
        )
        existing_df = snapshot.members.select("member_name", lit(True).alias("existed"))
        planned_df = stage(
            periods_df.join(existing_df, "member_name", "left").fillna(
                {"existed": False}
            )
        )

        metadata_by_view = _fetch_table_metadata(snapshot, planned_df)
        tasks = [
            partial(_extend, warehouse, rows, as_of, confirm)
            for rows in metadata_by_view.values()
        ]
        results = zip(
            metadata_by_view, run_concurrently(warehouse.spark, tasks), strict=True
        )
        failures = [(name, failure) for name, failure in results if failure]
        failures_df = create_local_df(
            warehouse.spark, failures, "view_name string, failure string"
        )
        report_df = planned_df.join(failures_df, "view_name", "left")

        succeeded_df = report_df.where(isnull("failure"))
        with warehouse.registry.edit() as registry:
            registry.members = registry.members.unionByName(
                _periods_to_members(succeeded_df)
            )
            registry.views = _advance_last_date(registry.views, succeeded_df)
    return report_df


def provision_periods(table: PeriodTable, periods: Sequence[Member]) -> list[Member]:
    """Create an empty member for each period not yet registered by name, and return those members.

    Also advances the view's last covered day, so that the next rollover starts after them.
    """
    if not periods:
        return []
    members = table.refresh()
    is_requested = col("member_name").isin([period.member_name for period in periods])
    registered_names = collect_member_names(
        table.warehouse.registry.current().members.where(is_requested)
    )
    new_members = [
        period for period in periods if period.member_name not in registered_names
    ]
    members += new_members
    if len(members) > MAX_MEMBERS:
        raise ValueError(f"a view has at most {MAX_MEMBERS} members")
    if new_members:
        table.create_empty_members([member.member_name for member in new_members])
        table.show(members)
        with table.warehouse.registry.edit() as registry:
            registry.put_table(table.layout, members)
            registry.put_coverage(table.name, calendar.last_covered_day(members))
    return new_members


def _resolve_interval_months(months: int | None) -> Column:
    if months is not None:
        validate_period_width(months)
        return lit(months)
    registered_months = col("interval_months")
    return when(registered_months >= 1, registered_months).otherwise(
        DEFAULT_INTERVAL_MONTHS
    )


def _generate_next_periods(
    due_df: DataFrame, width: Column, num_periods: Column
) -> DataFrame:
    numbered_df = due_df.withColumn("width_months", width).withColumn(
        "period_no", explode(sequence(lit(1), num_periods))
    )
    months = col("width_months").cast("long")
    start_month = (
        calendar.month_index("last_date") + 1 + (col("period_no") - 1) * months
    )
    return numbered_df.withColumns(
        calendar.period_columns(col("view_name"), start_month, months)
    )


def _periods_to_members(periods_df: DataFrame) -> DataFrame:
    """Return the new members, deduplicated in case a view is registered twice."""
    return (
        periods_df.where(~col("existed"))
        .groupBy("member_name", "view_name")
        .agg(
            F.min("period_start").alias("range_start"),
            F.max("period_end_excl").alias("range_end"),
        )
    )


def _advance_last_date(views_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    latest_end_df = periods_df.groupBy("view_id").agg(
        F.max("period_end").alias("reach")
    )
    joined_df = views_df.join(latest_end_df, "view_id", "left")
    return joined_df.withColumn("last_date", coalesce("reach", "last_date")).drop(
        "reach"
    )


def _fetch_table_metadata(
    snapshot: Snapshot, planned_df: DataFrame
) -> dict[str, list[Row]]:
    """Fetch the layout, members and new members of each stored due view in a single collect."""
    new_members_df = planned_df.where(~col("existed")).selectExpr(
        "view_name", "member_name", "'new' section"
    )
    due_layouts_df = snapshot.layouts.join(planned_df, "view_name", "left_semi")
    all_metadata_df = snapshot.rows().unionByName(
        new_members_df, allowMissingColumns=True
    )
    due_metadata_df = all_metadata_df.join(due_layouts_df, "view_name", "left_semi")
    metadata_by_view = defaultdict(list)
    for row in collect_bounded(
        due_metadata_df, MAX_FETCHED_ROWS, "members of due tables"
    ):
        metadata_by_view[row.view_name].append(row)
    return metadata_by_view


def _extend(
    warehouse: Warehouse, rows: Sequence[Row], as_of: date, confirm: Callable | None
) -> str | None:
    """Create and publish a table's new members. On error, roll back, log and return the message."""
    layout, members = parse_view_entry(rows)
    table = PeriodTable(warehouse, layout)
    new_names = sorted({row.member_name for row in rows if row.section == "new"})
    try:
        if len(members) + len(new_names) > MAX_MEMBERS:
            raise ValueError(f"a view has at most {MAX_MEMBERS} members")
        table.mirror(members)
        table.create_empty_members(new_names)
        table.show([*members, *(Member(name, None, None) for name in new_names)])
        if confirm:
            confirm(table)
    except Exception as error:
        # Best-effort cleanup: the new members are empty and unregistered, so orphans are harmless.
        with suppress(Exception):
            table.unlink_members(new_names)
            table.show(members)
        error_message = f"roll of '{table.name}' as of {as_of} undone: {error}"
        warehouse.log.record("rollover", error_message, about=table.name)
        return error_message
    return None
