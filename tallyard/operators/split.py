"""Convert a regular table into a partitioned view and read from partitioned views."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub
from pyspark.sql.types import StructType

from tallyard.functions.calendar import Member, home_member
from tallyard.functions.quoting import identifier, quote_identifiers
from tallyard.functions.times import timestamp_ntz_literal
from tallyard.functions.values import coalesce_zero, total
from tallyard.operators.checks import (
    find_range_violations,
    find_key_violations,
    checksum,
)
from tallyard.operators.periods import SplitSpec
from tallyard.sources.period_table import PeriodTable, backup_name
from tallyard.sources.registry import TableLayout, members_to_df
from tallyard.sources.warehouse import Warehouse

DATE_TYPES = ("date", "timestamp", "timestamp_ntz")


class KeyViolationError(ValueError):
    """Raised when rows to be copied by a split have null or duplicate keys."""

    def __init__(self, key: Sequence[str], bad_rows: int):
        super().__init__(
            f"{bad_rows} rows have a null or repeated key ({', '.join(key)})"
        )
        self.bad_rows = bad_rows


def split_table(
    warehouse: Warehouse,
    name: str,
    key_columns: Sequence[str],
    date_column: str,
    spec: SplitSpec,
) -> PeriodTable:
    """Split a table into members and publish them as a view with the same name.

    The full original table is kept as ``<name>_bck``, and the view is registered for rollover.
    Key validation is skipped if there are no key columns. On failure, the error is logged and
    re-raised, and the original table keeps its name. Repeat the call to resume an interrupted run.
    """
    layout = TableLayout(
        name, f"{name}_members", list(key_columns), date_column, ranges_hold=True
    )
    members = spec.members(name)

    def register_view() -> None:
        storage_definition = json.loads(warehouse.definition(layout.storage))
        full_layout = layout._replace(
            location=storage_definition["location"],
            structure=StructType.fromJson(storage_definition["schema"])[:-1].json(),
            backup=warehouse.definition(backup_name(name)),
            copied=[members[0].range_start, members[-1].range_end],
        )
        with warehouse.registry.edit() as registry:
            registry.put_table(full_layout, members)
            registry.put_coverage(name, spec.last_date, spec.months)
        warehouse.attached[name] = (full_layout, members)

    with warehouse.logging_failures("split", f"split of '{name}' undone"):
        if warehouse.is_view(name) or warehouse.registry.layout(name):
            return _resume_split(PeriodTable(warehouse, layout), members, register_view)
        restore_original(warehouse, name)
        _validate_source(warehouse, layout, spec)
        try:
            table = stage_split(warehouse, warehouse.read(name), layout, spec)
            require_ranges(table, members)
            publish_with_backup(
                warehouse, name, table.view_query(members), confirm=register_view
            )
        except Exception:
            warehouse.abandon(layout.storage)
            raise
        return table


def stage_split(
    warehouse: Warehouse, source_df: DataFrame, layout: TableLayout, spec: SplitSpec
) -> PeriodTable:
    """Copy rows in the spec's date range into new, unpublished members in a single source scan."""
    members = spec.members(layout.view_name)
    in_range_df = source_df.where(spec.covers(col(layout.date_column)))
    assigned_df = in_range_df.withColumn(
        "member_name", home_member(layout.date_column, members)
    )
    return PeriodTable.stage(warehouse, layout, assigned_df, members)


def require_ranges(table: PeriodTable, members: Sequence[Member]) -> None:
    """Raise ``ValueError`` if any stored row is outside its member's date range."""
    violation_count = find_range_violations(
        table.rows(), table.date_column, members
    ).count()
    if violation_count:
        raise ValueError(
            f"{violation_count} rows lie outside the range of their member"
        )


def publish_with_backup(
    warehouse: Warehouse,
    name: str,
    query: str,
    confirm: Callable[[], None] | None = None,
) -> None:
    """Rename a table to ``<name>_bck`` and create a view under its original name.

    The ``confirm`` callback runs last, for example to validate or register the view. If any step
    fails, the rename is rolled back and no backup remains.
    """
    restore_original(warehouse, name)
    warehouse.rename(name, backup_name(name))
    try:
        warehouse.define_view(name, query)
        if confirm:
            confirm()
    except Exception:
        warehouse.detach(name)
        restore_original(warehouse, name)
        raise


def restore_original(warehouse: Warehouse, name: str) -> None:
    """Rename the backup to its original name if an incomplete publish left that name unused."""
    if not warehouse.exists(name) and warehouse.exists(backup_name(name)):
        warehouse.rename(backup_name(name), name)


def import_table(
    warehouse: Warehouse,
    name: str,
    key_columns: Sequence[str],
    date_column: str,
    source_df: DataFrame,
    members: Sequence[Member],
) -> PeriodTable:
    """Import an externally partitioned table whose key is unique within each member.

    Each row stays in the member given by its ``member_name``, even if its date is out of range.
    """
    if warehouse.exists(name) or warehouse.registry.layout(name):
        raise ValueError(f"there is a table or view {name} already")
    layout = TableLayout(
        name, f"{name}_members", list(key_columns), date_column, ranges_hold=False
    )
    table = PeriodTable.stage(warehouse, layout, source_df, members)
    with warehouse.registry.edit() as registry:
        registry.put_table(table.layout, members)
    table.mirror(members)
    return table


def create_member_tables(table: PeriodTable, members: Sequence[Member]) -> list[str]:
    """Create one table per member over its existing files and return the table names."""
    locations, table_names = table.locations(), []
    for member in members:
        name = table.warehouse.free_name(
            re.sub(r"[^A-Za-z0-9_]", "_", member.member_name)
        )
        table.warehouse.attach(name, locations[member.member_name], table.stored_schema)
        table_names.append(name)
    return table_names


def union_view(
    warehouse: Warehouse, name: str, tables: Sequence[str], schema: StructType
) -> DataFrame:
    """Create a ``UNION ALL`` view over the tables with a fixed column list, keeping duplicates."""
    selects = [
        f"SELECT {quote_identifiers(schema.names)} FROM {warehouse.qualified(table)}"
        for table in tables
    ]
    empty_query = (
        f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema.toNullable().toDDL()}>>))"
    )
    warehouse.define_view(name, " UNION ALL ".join(selects) or empty_query)
    return warehouse.read(name)


def read_range(
    table: PeriodTable, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return the view's rows with ``start <= time < end``, including ``member_name``.

    A time filter alone does not prune partitions, so the read is also limited to the overlapping
    members. Pruning applies only if all rows are known to be within their member's range;
    otherwise it could miss rows.
    """
    members = table.refresh()
    if table.layout.ranges_hold:
        start_at = _to_datetime(start)
        end_at = _to_datetime(end)
        members = [
            member
            for member in members
            if _to_datetime(member.range_start) < end_at
            and start_at < _to_datetime(member.range_end)
        ]
    time_col = col(identifier(table.date_column))
    df = table.rows(member.member_name for member in members)
    return df.where(
        (time_col >= timestamp_ntz_literal(start))
        & (time_col < timestamp_ntz_literal(end))
    )


def manifest(table: PeriodTable, **sums: Column) -> DataFrame:
    """Return the period, ``row_count`` and time span of each member, including empty members.

    Each keyword argument adds a column with the per-member sum of the given expression.
    """
    members = table.refresh()
    by_member = table.rows().groupBy("member_name")
    stats_df = by_member.agg(
        count("*").alias("row_count"),
        F.min(table.date_column).alias("first_time"),
        F.max(table.date_column).alias("last_time"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    return (
        members_to_df(table.spark, members)
        .join(stats_df, "member_name", "left")
        .select(
            "member_name",
            col("range_start").alias("period_start"),
            date_sub("range_end", 1).alias("period_end"),
            *(coalesce_zero(name).alias(name) for name in ("row_count", *sums)),
            "first_time",
            "last_time",
        )
    )


def verify_split(table: PeriodTable, original_df: DataFrame) -> DataFrame:
    """Flag each member as ``intact`` if it holds exactly the original rows for its period.

    Both sides are aggregated map-side to a row count and a sum of row hashes, so no data rows are
    shuffled. Run this before dropping a backup.
    """
    members = table.refresh()
    checksum_expr = checksum(original_df)

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        row_count = count("*").alias(f"{prefix}_rows")
        return df.groupBy("member_name").agg(
            row_count, checksum_expr.alias(f"{prefix}_digest")
        )

    expected_df = summarize(
        original_df.withColumn("member_name", table.home(members)), "original"
    )
    counts_match = col("original_rows") == col("stored_rows")
    is_intact = counts_match & col("original_digest").eqNullSafe(col("stored_digest"))
    return (
        members_to_df(table.spark, members)
        .join(expected_df, "member_name", "left")
        .join(summarize(table.rows(), "stored"), "member_name", "left")
        .fillna(0, ["original_rows", "stored_rows"])
        .select(
            "member_name", "original_rows", "stored_rows", is_intact.alias("intact")
        )
    )


def _validate_source(
    warehouse: Warehouse, layout: TableLayout, spec: SplitSpec
) -> None:
    """Validate the arguments and the keys of in-range rows before any data is copied."""
    name = layout.view_name
    if not warehouse.exists(name):
        raise ValueError(f"there is no table {name}")
    if warehouse.exists(backup_name(name)):
        raise ValueError(f"the backup's name {backup_name(name)} is taken")
    source_df = warehouse.read(name)
    dtypes = dict(source_df.dtypes)
    if missing := [column for column in layout.key if column not in dtypes]:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
    if dtypes[layout.date_column] not in DATE_TYPES:
        raise ValueError(
            f"{layout.date_column} is {dtypes[layout.date_column]}, not a date or time"
        )
    if "member_name" in map(str.lower, dtypes):
        raise ValueError(
            f"{name} has a column member_name, which the members need for themselves"
        )
    if layout.key_columns:
        in_range_df = source_df.where(spec.covers(col(layout.date_column)))
        (bad_rows,) = (
            find_key_violations(in_range_df, layout.key).agg(total("row_count")).first()
        )
        if bad_rows:
            raise KeyViolationError(layout.key, bad_rows)


def _resume_split(
    table: PeriodTable, members: Sequence[Member], register_view: Callable[[], None]
) -> PeriodTable:
    """Open the view published by an earlier run of the same split, registering it if needed."""
    warehouse = table.warehouse
    requested_layout = table.layout
    table.refresh()
    is_same_split = (
        (table.layout.storage, table.layout.key)
        == (requested_layout.storage, requested_layout.key)
        and warehouse.exists(requested_layout.storage)
        and {member.member_name for member in members} <= set(table.stored_members())
    )
    if not is_same_split:
        raise ValueError(f"{table.name} is a view that this split did not make")
    if warehouse.registry.layout(table.name) is None:
        register_view()
    return PeriodTable.open(warehouse, table.name)


def _to_datetime(value: date | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.combine(value, time())
