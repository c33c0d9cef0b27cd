"""Repair, compact, repartition and archive the members (partitions) of a partitioned table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, regexp_extract, when

from tallyard.functions import calendar
from tallyard.functions.values import total
from tallyard.operators.periods import SplitSpec
from tallyard.operators.reshape import flag_duplicate_keys
from tallyard.operators.split import require_ranges
from tallyard.operators.writes import replace_rows, has_status
from tallyard.session import collect_bounded
from tallyard.sources import files
from tallyard.sources.period_table import PeriodTable, backup_name, collect_member_names
from tallyard.sources.registry import MAX_FETCHED_ROWS, TableLayout
from tallyard.sources.scratch import stage

RECONCILIATION_KEY = ("old_member", "new_member")
LEFT_BEHIND = "left_behind"


def relocate_misplaced_rows(table: PeriodTable, job: str) -> DataFrame:
    """Move each row to the member that covers its date; rows with no such member stay in place.

    Duplicate keys are resolved in favor of the row already in the correct member, otherwise the
    row with the lowest member name. Returns an audit log of the misplaced rows with all their
    columns, the target ``home_member`` and a ``write_status`` of moved or removed.
    """
    target_member = col("home_member")
    return replace_rows(
        table,
        f"refile-{job}",
        decide=lambda: _plan_relocation(table),
        remove=lambda plan_df: plan_df,
        add=lambda plan_df: plan_df.where(has_status("moved")).withColumn(
            "member_name", target_member
        ),
    )


def validate_member_ranges(table: PeriodTable) -> None:
    """Check that every row is within its member's range, enabling pruning in later jobs."""
    require_ranges(table, table.refresh())
    table.commit(ranges_hold=True)
    table.refresh()


def get_member_file_stats(table: PeriodTable) -> DataFrame:
    """Return row, file, byte and write counts for each non-empty stored member."""
    # Spark includes the same UUID in the name of every file produced by a single write.
    write_id = regexp_extract("file_path", r"part-\d+-([0-9a-f-]{36})[^/]*$", 1)
    return (
        table.rows()
        .select("member_name", "_metadata.file_path", "_metadata.file_size")
        .groupBy("member_name", "file_path", "file_size")
        .count()
        .groupBy("member_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("byte_count"),
            count_distinct(write_id).alias("write_count"),
        )
    )


def compact_members(
    table: PeriodTable, job: str, small_file_bytes: int = 8 << 20
) -> list[str]:
    """Compact members with small files from multiple appends, and return their names.

    Compaction is safe to rerun, so ``job`` is only a label and can be reused across runs.
    """
    table.refresh()
    has_small_files = col("byte_count") / col("file_count") < small_file_bytes
    member_names = collect_member_names(
        get_member_file_stats(table).where((col("write_count") > 1) & has_small_files)
    )
    if member_names:
        table.replace_members(
            f"compact-{job}-{uuid4().hex[:12]}", member_names, table.rows(member_names)
        )
    return member_names


def repartition_table(
    table: PeriodTable, months: int, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Repartition a view's full date range into periods of ``months`` months and cut over to them.

    Rows are assigned by date and deduplicated by key, keeping the row with the lowest member name.
    The cutover happens only if the new members' counts and sums reconcile with the old view, and
    the old members stay readable as a backup view. ``sum_columns`` must be integers or decimals.
    The registry write is the commit point: until then, all readers and writers use the old members.

    Returns the control totals: row counts and sums per ``old_member`` and ``new_member``.
    """
    warehouse = table.warehouse
    old_members = table.refresh()
    if not old_members:
        empty_df = table.rows([]).withColumns(
            dict.fromkeys(RECONCILIATION_KEY, col("member_name"))
        )
        return _compute_control_totals(empty_df, RECONCILIATION_KEY, sum_columns)
    with warehouse.logging_failures("split", f"new split of '{table.name}' undone"):
        spec = SplitSpec(
            months, old_members[0].range_start, max(m.range_end for m in old_members)
        )
        new_members = spec.members(table.name)
        assigned_df = _with_new_member(
            table, [member.member_name for member in old_members], spec
        )
        control_totals_df = stage(
            _compute_control_totals(assigned_df, RECONCILIATION_KEY, sum_columns)
        )

        storage, backup_view = _next_available_names(table)
        layout = table.layout._replace(storage=storage, ranges_hold=True)
        output_df = assigned_df.where(col("new_member") != LEFT_BEHIND).select(
            *table.columns, col("new_member").alias("member_name")
        )
        new_table = PeriodTable.stage(warehouse, layout, output_df, new_members)
        try:
            _validate_control_totals(new_table, control_totals_df, sum_columns)
            with warehouse.registry.edit() as registry:
                registry.put_table(
                    _copy_layout_with_name(table, backup_view), old_members
                )
                registry.put_table(new_table.layout, new_members)
                registry.put_coverage(table.name, spec.last_date, months)
        except Exception:
            warehouse.detach(storage)
            raise
    table.refresh()
    PeriodTable.open(warehouse, backup_view)
    return control_totals_df


def archive_old_periods(
    table: PeriodTable, as_of: date, keep_months: int
) -> PeriodTable:
    """Move members that ended at least ``keep_months`` months before ``as_of`` to ``<name>_archive``.

    This is a metadata-only operation: the archive takes ownership of the members' files and
    exposes them before they are removed from the source view. Returns the archive table.
    """
    warehouse = table.warehouse
    archive_name = f"{table.name}_archive"
    cutoff = calendar.subtract_months(as_of, keep_months)
    members = table.refresh()
    expired = [member for member in members if member.range_end <= cutoff]
    retained = [member for member in members if member.range_end > cutoff]
    locations = table.locations()
    expired_locations = {
        member.member_name: locations[member.member_name] for member in expired
    }

    previous_layout, archived = warehouse.registry.entry(archive_name)
    location = files.make_folder(
        table.spark, f"{warehouse.root}/tables/{archive_name}_members"
    )
    layout = _copy_layout_with_name(table, archive_name)._replace(
        storage=f"{archive_name}_members",
        ranges_hold=False,
        location=location,
        moved={
            **(previous_layout.moved if previous_layout else {}),
            **expired_locations,
        },
    )
    archive = PeriodTable(warehouse, layout)
    archive.attach_storage(archived + expired)
    archive.show(archived + expired)
    table.show(retained)
    with warehouse.registry.edit() as registry:
        registry.put_table(layout, archived + expired)
        location_overrides = {**table.layout.moved, **dict.fromkeys(expired_locations)}
        registry.put_table(table.layout._replace(moved=location_overrides), retained)
    table.refresh()
    return archive


def _copy_layout_with_name(table: PeriodTable, view_name: str) -> TableLayout:
    """Copy a table's layout under a new view name, clearing the references to its original table."""
    return table.layout._replace(view_name=view_name, backup=None, copied=None)


def _next_available_names(table: PeriodTable) -> tuple[str, str]:
    """Return the next storage and backup view names unused in both the registry and the catalog."""
    warehouse = table.warehouse
    table_name = table.name
    layouts_df = warehouse.registry.current().layouts.where(
        col("view_name").startswith(table_name)
    )
    rows = collect_bounded(
        layouts_df.select("view_name", "storage"), MAX_FETCHED_ROWS, "tables"
    )
    used_names = {name for row in rows for name in row}

    def find_unused_name(prefix: str) -> str:
        candidates = (f"{prefix}{suffix if suffix > 1 else ''}" for suffix in count(1))
        return next(
            name
            for name in candidates
            if name not in used_names and not warehouse.exists(name)
        )

    return find_unused_name(f"{table_name}_members"), find_unused_name(
        backup_name(table_name)
    )


def _plan_relocation(table: PeriodTable) -> DataFrame:
    df = table.rows().withColumn("home_member", table.home(table.members()))
    in_correct_member = col("member_name") == col("home_member")
    misplaced_df = stage(df.where(~in_correct_member))
    existing_keys_df = (
        df.where(in_correct_member)
        .join(misplaced_df, table.key, "left_semi")
        .select(*table.key, lit(True).alias("_occupied"))
    )
    # Keys are unique within a member, so each window partition has at most one row per member.
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy("member_name")
    )
    status = when(isnull("_occupied") & (row_number == 1), "moved").otherwise("removed")
    plan_df = misplaced_df.join(existing_keys_df, table.key, "left").withColumn(
        "write_status", status
    )
    return plan_df.drop("_occupied")


def _with_new_member(
    table: PeriodTable, old_member_names: Sequence[str], spec: SplitSpec
) -> DataFrame:
    """Return the view's rows with ``old_member`` and ``new_member`` columns."""
    df = flag_duplicate_keys(table, table.rows(old_member_names)).withColumnRenamed(
        "member_name", "old_member"
    )
    should_copy = spec.covers(col(table.date_column)) & ~col("_repeat")
    new_member = table.home(spec.members(table.name))
    return df.withColumn(
        "new_member", when(should_copy, new_member).otherwise(LEFT_BEHIND)
    )


def _compute_control_totals(
    df: DataFrame, group_columns: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    sums = (total(column).alias(column) for column in sum_columns)
    return df.groupBy(*group_columns).agg(F.count("*").alias("row_count"), *sums)


def _validate_control_totals(
    new_table: PeriodTable, control_totals_df: DataFrame, sum_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if a new member's row count or sums differ from the control totals."""
    expected_df = (
        control_totals_df.where(col("new_member") != LEFT_BEHIND)
        .groupBy("new_member")
        .agg(*(F.sum(column) for column in ("row_count", *sum_columns)))
    )
    actual_df = _compute_control_totals(new_table.rows(), ["member_name"], sum_columns)
    unmatched_df = (
        actual_df.union(expected_df)
        .groupBy(*actual_df.columns)
        .count()
        .where("count = 1")
    )
    if mismatch := unmatched_df.first():
        raise ValueError(
            f"{mismatch.member_name} does not hold the rows of the old view"
        )
