"""Tests for partitioned table writes and maintenance, including crash recovery and idempotency."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tallyard.operators import maintenance, rollover, split, writes
from tallyard.operators.split import import_table
from tallyard.plans import changes, get_reference_sql
from tallyard.session import create_local_df
from tallyard.sources import files
from tallyard.sources.batches import BatchTable
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.warehouse import Warehouse
from tests import shifts
from tests.shifts import (
    APRIL,
    CORRECTION_SCHEMA,
    IN_RANGE_ROWS,
    END_OF_MAY,
    JULY,
    JUNE,
    MAY,
    MEMBERS,
)
from tests.support import (
    Stop,
    assert_same_rows,
    fail_on_nth_call,
    read_records,
    collect_rows,
    run_sql,
)


def step_name(step):
    return f"{step[1]}-{step[2]}"


@pytest.fixture
def table(warehouse):
    return shifts.create_partitioned_table(warehouse)


@pytest.fixture
def untidy(spark, warehouse):
    """Import a table with a misplaced duplicate, a misplaced row and a row in an unlisted member."""
    rows = [
        (1, APRIL, 1, MEMBERS[0]),
        (1, APRIL, 2, MEMBERS[1]),
        (2, JUNE, 3, MEMBERS[1]),
    ]
    source_df = create_local_df(
        spark, [*rows, (3, MAY, 4, "lost")], f"{shifts.SCHEMA}, member_name string"
    )
    return import_table(
        warehouse, "shifts", ["id"], "at", source_df, shifts.SPEC.members("shifts")
    )


def get_write_statuses(ledger_df):
    return [row.write_status for row in ledger_df.orderBy("no").collect()]


def test_append_rejects_invalid_rows_and_retries_out_of_range_rows_after_rollover(
    spark, warehouse, table
):
    rows = [
        (5, JUNE, 1),
        (5, JUNE, 2),
        (1, APRIL, 3),
        (1, MAY, 4),
        (None, MAY, 5),
        (6, JULY, 6),
    ]
    incoming_df = shifts.make_incoming_df(spark, *rows)
    first_statuses = get_write_statuses(
        writes.append_rows(table, incoming_df, ["no"], "first")
    )
    assert first_statuses == [
        "inserted",
        *["duplicate_key"] * 2,
        "inserted",
        "null_key",
        "no_period",
    ]
    assert (
        get_write_statuses(writes.append_rows(table, incoming_df, ["no"], "first"))
        == first_statuses
    )
    assert "inserted" not in get_write_statuses(
        writes.append_rows(table, incoming_df, ["no"], "again")
    )
    assert table.stored_members() == MEMBERS

    rollover.roll_forward(warehouse, date(2014, 6, 30))
    assert get_write_statuses(
        writes.retry_rows_without_period(table, "first", ["no"], "retry")
    ) == ["inserted"]
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, rows[0], rows[3], rows[5]])


@pytest.mark.parametrize("write", [writes.append_rows, writes.upsert_rows])
def test_reusing_job_name_with_different_input_raises(spark, table, write):
    incoming_df = shifts.make_incoming_df(spark, (5, JUNE, 1), (6, JUNE, 1))
    write(table, incoming_df, ["no"], "daily")
    write(table, incoming_df.orderBy(incoming_df.id.desc()), ["no"], "daily")
    with pytest.raises(ValueError, match="other input"):
        write(
            table,
            shifts.make_incoming_df(spark, (5, JUNE, 1), (7, JUNE, 1)),
            ["no"],
            "daily",
        )


def test_append_to_imported_table_reads_only_target_members(spark, untidy):
    writes.append_rows(
        untidy, shifts.make_incoming_df(spark, (8, JUNE, 0)), ["no"], "first"
    )
    incoming_df = shifts.make_incoming_df(
        spark, (2, JUNE, 0), (8, JUNE, 0), (9, JUNE, 0)
    )
    # Corrupt the files of all other members so that reading any of them fails.
    for member_name, location in untidy.locations().items():
        if member_name != MEMBERS[2]:
            for file in Path(location.removeprefix("file:")).glob("*.parquet"):
                file.write_bytes(b"unreadable")
    ledger_df = writes.append_rows(untidy, incoming_df, ["no"], "second")
    assert get_write_statuses(ledger_df) == [
        "duplicate_key",
        "duplicate_key",
        "inserted",
    ]


def test_deleted_misplaced_key_can_be_appended_again(spark, untidy):
    incoming_df = shifts.make_incoming_df(spark, (2, JUNE, 0))
    assert get_write_statuses(
        writes.append_rows(untidy, incoming_df, ["no"], "first")
    ) == ["duplicate_key"]
    delete_df = create_local_df(
        spark, [(1, "delete", 2, JUNE, None, None)], CORRECTION_SCHEMA
    )
    writes.apply_corrections(untidy, delete_df, "job")
    assert get_write_statuses(
        writes.append_rows(untidy, incoming_df, ["no"], "second")
    ) == ["inserted"]


def test_append_retry_after_partial_write_inserts_each_row_once(
    spark, table, monkeypatch
):
    rows = [(5, JUNE, 1), (6, MAY, 2)]
    original_insert = PeriodTable.insert

    def insert_partially_then_crash(self, accepted_df):
        original_insert(self, accepted_df.where("id = 5"))
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PeriodTable, "insert", insert_partially_then_crash)
        writes.append_rows(table, shifts.make_incoming_df(spark, *rows), ["no"], "job")
    ledger_df = writes.append_rows(
        table, shifts.make_incoming_df(spark, *rows), ["no"], "job"
    )
    assert get_write_statuses(ledger_df) == ["inserted", "inserted"]
    assert_same_rows(table.view(), IN_RANGE_ROWS + rows)


def test_rerunning_old_job_preserves_later_changes(spark, table):
    append_df = shifts.make_incoming_df(spark, (5, JUNE, 1))
    upsert_df = shifts.make_incoming_df(spark, (6, JUNE, 1))
    later_corrections = [
        (1, "delete", 5, JUNE, None, None),
        (2, "update", 6, JUNE, None, 9),
    ]
    for _ in range(2):
        writes.append_rows(table, append_df, ["no"], "old")
        writes.upsert_rows(table, upsert_df, ["no"], "old")
        writes.apply_corrections(
            table, create_local_df(spark, later_corrections, CORRECTION_SCHEMA), "later"
        )
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (6, JUNE, 9)])


@pytest.mark.parametrize("write", [writes.append_rows, writes.upsert_rows])
def test_incoming_rows_are_cast_to_table_schema_and_keep_their_values(
    spark, warehouse, write
):
    table_schema = "id bigint, at timestamp_ntz, status string, cents int"
    existing_rows = [(1, MAY, "paid", 1)]
    create_local_df(spark, existing_rows, table_schema).write.saveAsTable(
        warehouse.qualified("shifts")
    )
    table = shifts.split(warehouse)
    incoming_schema = "cents double, status string, at date, id int"
    write(
        table,
        create_local_df(spark, [(2.0, "open", MAY.date(), 2)], incoming_schema),
        ["id"],
        "job",
    )
    assert_same_rows(table.view(), [*existing_rows, (2, MAY, "open", 2)])


@pytest.mark.parametrize("write", [writes.append_rows, writes.upsert_rows])
def test_ties_in_order_columns_do_not_create_duplicate_keys(spark, table, write):
    rows = [(5, MAY, 1), (5, JUNE, 2)]
    write(table, create_local_df(spark, rows * 2, shifts.SCHEMA), ["id"], "job")
    assert_same_rows(table.view(), IN_RANGE_ROWS + rows)


def test_job_that_crashed_before_changing_data_is_reevaluated_on_retry(
    spark, table, monkeypatch
):
    move_df = create_local_df(
        spark, [(1, "update", 1, APRIL, JUNE, None)], CORRECTION_SCHEMA
    )
    fail_on_nth_call(monkeypatch, PeriodTable, "replace_members", Stop())
    with pytest.raises(Stop):
        writes.apply_corrections(table, move_df, "job")
    writes.append_rows(
        table, shifts.make_incoming_df(spark, (1, JUNE, 0)), ["no"], "meanwhile"
    )
    writes.apply_corrections(table, move_df, "job")
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (1, JUNE, 0)])


def test_append_resumed_after_repartition_writes_to_new_members(
    spark, table, monkeypatch
):
    incoming_df = shifts.make_incoming_df(spark, (5, JUNE, 1))
    fail_on_nth_call(monkeypatch, PeriodTable, "insert", Stop())
    with pytest.raises(Stop):
        writes.append_rows(table, incoming_df, ["no"], "job")
    maintenance.repartition_table(table, 2)
    writes.append_rows(table, incoming_df, ["no"], "job")
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (5, JUNE, 1)])


def test_upsert_rewrites_only_affected_members(spark, table):
    files_before = set(table.rows().inputFiles())
    incoming_df = shifts.make_incoming_df(
        spark, (2, MAY, 1), (2, MAY, None), (7, JUNE, 2), (8, JULY, 3)
    )
    ledger_df = writes.upsert_rows(table, incoming_df, ["no"], "job")
    assert get_write_statuses(ledger_df) == [
        "superseded",
        "updated",
        "inserted",
        "no_period",
    ]
    assert_same_rows(
        table.view(), [IN_RANGE_ROWS[0], (2, MAY, None), IN_RANGE_ROWS[2], (7, JUNE, 2)]
    )
    (unchanged_file,) = files_before & set(table.rows().inputFiles())
    assert MEMBERS[0] in unchanged_file


def test_rollover_preserves_rewritten_member(spark, warehouse, table):
    writes.upsert_rows(
        table, shifts.make_incoming_df(spark, (1, APRIL, 99)), ["no"], "job"
    )
    rollover.roll_forward(warehouse, date(2014, 6, 30))
    assert_same_rows(table.view(), [(1, APRIL, 99), *IN_RANGE_ROWS[1:]])


def test_rows_can_be_appended_to_rewritten_member(spark, table):
    writes.upsert_rows(
        table, shifts.make_incoming_df(spark, (7, JUNE, 2)), ["no"], "day 1/2: 100%"
    )
    writes.append_rows(
        table, shifts.make_incoming_df(spark, (8, JUNE, 3)), ["no"], "day 1/2: 100%"
    )
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (7, JUNE, 2), (8, JUNE, 3)])


@pytest.mark.parametrize(
    "step",
    [(files, "write_text", 2), (files, "write_text", 4), (PeriodTable, "_alter", 2)],
    ids=step_name,
)
def test_interrupted_move_does_not_lose_or_duplicate_row(
    spark, table, monkeypatch, step
):
    move_df = create_local_df(
        spark, [(1, "update", 1, APRIL, JUNE, None)], CORRECTION_SCHEMA
    )
    fail_on_nth_call(monkeypatch, step[0], step[1], Stop(), call=step[2])
    with pytest.raises(Stop):
        writes.apply_corrections(table, move_df, "job")
    assert collect_rows(
        writes.apply_corrections(table, move_df, "job"), "write_status"
    ) == [("updated",)]
    assert_same_rows(table.view(), [(1, JUNE, 10), *IN_RANGE_ROWS[1:]])


def test_next_job_completes_interrupted_move_before_writing(spark, table, monkeypatch):
    move_df = create_local_df(
        spark, [(1, "update", 1, APRIL, JUNE, None)], CORRECTION_SCHEMA
    )
    fail_on_nth_call(monkeypatch, PeriodTable, "_alter", Stop(), call=2)
    with pytest.raises(Stop):
        writes.apply_corrections(table, move_df, "job")
    ledger_df = writes.append_rows(
        table, shifts.make_incoming_df(spark, (1, JUNE, 0)), ["no"], "other"
    )
    assert get_write_statuses(ledger_df) == ["duplicate_key"]


@pytest.mark.parametrize(
    ("asked", "expected"),
    [
        ([("update", 2, MAY, JULY, 1)], ["no_period"]),
        ([("update", 2, MAY, END_OF_MAY, 1)], ["duplicate_key"]),
        (
            [("update", 2, MAY, JUNE, 1), ("update", 2, END_OF_MAY, JUNE, 1)],
            ["duplicate_key"] * 2,
        ),
        ([("delete", 2, MAY, None, None), ("update", 2, MAY, MAY, 20)], ["updated"]),
        ([("DELETE", 2, MAY, None, None), ("delete", 9, MAY, None, None)], []),
    ],
)
def test_rejected_or_noop_corrections_leave_table_unchanged(
    spark, table, asked, expected
):
    corrections_df = create_local_df(
        spark, [(i, *fields) for i, fields in enumerate(asked)], CORRECTION_SCHEMA
    )
    ledger_df = writes.apply_corrections(table, corrections_df, "job")
    assert [row.write_status for row in ledger_df.collect()] == expected
    assert_same_rows(table.view(), IN_RANGE_ROWS)


def test_relocating_misplaced_rows_repairs_table_and_is_idempotent(untidy):
    with pytest.raises(ValueError, match="3 rows lie outside"):
        maintenance.validate_member_ranges(untidy)
    ledger_df = maintenance.relocate_misplaced_rows(untidy, "first").select(
        "cents", "write_status"
    )
    assert_same_rows(ledger_df, [(2, "removed"), (3, "moved"), (4, "moved")])
    assert_same_rows(untidy.view(), [(1, APRIL, 1), (2, JUNE, 3), (3, MAY, 4)])
    assert maintenance.relocate_misplaced_rows(untidy, "second").isEmpty()
    maintenance.validate_member_ranges(untidy)
    assert untidy.layout.ranges_hold


def test_compaction_merges_small_files_once_and_preserves_rows(spark, table):
    for row_id in (5, 6):
        writes.append_rows(
            table, shifts.make_incoming_df(spark, (row_id, MAY, 0)), ["no"], str(row_id)
        )
    assert len(table.rows().inputFiles()) == 4
    assert maintenance.compact_members(table, "large enough", small_file_bytes=10) == []
    assert maintenance.compact_members(table, "first") == [MEMBERS[1]]
    assert maintenance.compact_members(table, "second") == []
    assert len(table.rows().inputFiles()) == 2
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (5, MAY, 0), (6, MAY, 0)])


def test_compaction_runs_again_with_reused_job_name(spark, table):
    for row_id in (5, 6):
        writes.append_rows(
            table, shifts.make_incoming_df(spark, (row_id, MAY, 0)), ["no"], str(row_id)
        )
        assert maintenance.compact_members(table, "nightly") == [MEMBERS[1]]
        assert len(table.rows().inputFiles()) == 2


def test_compacted_receipt_members_contain_existing_and_inserted_rows(spark, data_dir):
    existing_counts = Counter(
        row["member_name"] for row in read_records(data_dir, "stored_receipts")
    )
    target_members = run_sql(data_dir, get_reference_sql("append_rows"))["member_name"]
    inserted_counts = Counter(target_members.drop_null().to_pylist())
    expected = [
        (m, m in existing_counts and m in inserted_counts, row_count, 1)
        for m, row_count in (existing_counts + inserted_counts).items()
    ]
    assert_same_rows(changes.append_and_compact(spark, data_dir), expected)


def test_repartition_switches_view_and_keeps_old_members_as_backup(warehouse, table):
    maintenance.repartition_table(table, 2, ["cents"])
    new_table = PeriodTable.open(warehouse, "shifts")
    assert new_table.stored_members() == ["shifts_2014_04_05", "shifts_2014_06_07"]
    assert_same_rows(new_table.view(), IN_RANGE_ROWS)
    assert collect_rows(warehouse.registry.current().views) == [
        (1, "shifts", 2, date(2014, 7, 31))
    ]
    backup_table = PeriodTable.open(warehouse, "shifts_bck2")
    assert backup_table.stored_members() == MEMBERS
    assert_same_rows(backup_table.view(), IN_RANGE_ROWS)


def test_table_opened_before_repartition_writes_to_new_members(spark, table):
    maintenance.repartition_table(PeriodTable.open(table.warehouse, "shifts"), 2)
    writes.append_rows(
        table, shifts.make_incoming_df(spark, (9, JULY, 0)), ["no"], "job"
    )
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (9, JULY, 0)])


def test_table_opened_before_repartition_reads_new_members(warehouse, table):
    stale_tables = [PeriodTable.open(warehouse, "shifts") for _ in range(3)]
    maintenance.repartition_table(table, 2)
    assert split.read_range(stale_tables[0], MAY, JUNE).count() == 2
    assert sorted(collect_rows(split.manifest(stale_tables[1]), "row_count")) == [
        (0,),
        (3,),
    ]
    source_df = create_local_df(warehouse.spark, IN_RANGE_ROWS, shifts.SCHEMA)
    assert collect_rows(split.verify_split(stale_tables[2], source_df), "intact") == [
        (True,),
        (True,),
    ]


@pytest.mark.parametrize(
    "step",
    [
        (Warehouse, "attach", 1),
        (BatchTable, "write", 1),
        (Warehouse, "define_view", 1),
        (Warehouse, "define_view", 2),
    ],
    ids=step_name,
)
def test_append_after_interrupted_repartition_is_visible_in_view(
    spark, table, monkeypatch, step
):
    fail_on_nth_call(monkeypatch, step[0], step[1], Stop(), call=step[2])
    with pytest.raises(Stop):
        maintenance.repartition_table(table, 2)
    writes.append_rows(
        table, shifts.make_incoming_df(spark, (9, JUNE, 0)), ["no"], "job"
    )
    assert_same_rows(table.view(), [*IN_RANGE_ROWS, (9, JUNE, 0)])


def test_repartition_aborts_when_staged_members_are_missing_rows(
    warehouse, table, monkeypatch
):
    tables_before = shifts.list_table_names(warehouse)
    original_stage = PeriodTable.stage

    def stage_with_missing_row(warehouse, layout, rows, members):
        return original_stage(warehouse, layout, rows.where("id <> 1"), members)

    monkeypatch.setattr(PeriodTable, "stage", stage_with_missing_row)
    with pytest.raises(ValueError, match="does not hold the rows"):
        maintenance.repartition_table(table, 2, ["cents"])
    assert shifts.list_table_names(warehouse) == tables_before
    assert_same_rows(table.view(), IN_RANGE_ROWS)
    assert warehouse.log.read().count() == 1


@pytest.mark.parametrize(
    "step",
    [
        (PeriodTable, "show", 2),
        (PeriodTable, "unlink_members", 1),
        (BatchTable, "write", 1),
    ],
    ids=step_name,
)
def test_rows_remain_readable_when_archiving_is_interrupted(
    warehouse, table, monkeypatch, step
):
    fail_on_nth_call(monkeypatch, step[0], step[1], Stop(), call=step[2])
    with pytest.raises(Stop):
        maintenance.archive_old_periods(table, date(2014, 7, 31), keep_months=2)
    assert_same_rows(warehouse.read("shifts_archive"), IN_RANGE_ROWS[:1])

    for _ in range(2):
        archive = maintenance.archive_old_periods(
            table, date(2014, 7, 31), keep_months=2
        )
        assert_same_rows(archive.view(), IN_RANGE_ROWS[:1])
        assert_same_rows(table.view(), IN_RANGE_ROWS[1:])
        assert [
            member.member_name for member in archive.members() + table.members()
        ] == MEMBERS


def test_archived_member_is_not_provisioned_again(table):
    maintenance.archive_old_periods(table, date(2014, 7, 1), keep_months=2)
    assert rollover.provision_periods(table, shifts.SPEC.members("shifts")) == []
