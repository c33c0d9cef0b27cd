"""Tests for table splits, publishing, reads and rollover, with errors and crashes at each step."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyard.operators import rollover, split
from tallyard.operators.checks import audit_members
from tallyard.operators.periods import SplitSpec, rows_left_behind
from tallyard.session import create_local_df
from tallyard.sources.batches import BatchTable
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.tables import read_table, table_path
from tallyard.sources.warehouse import Warehouse
from tests import shifts
from tests.shifts import APRIL, IN_RANGE_ROWS, JULY, MAY, MEMBERS, OUT_OF_RANGE_ROWS
from tests.support import (
    Stop,
    assert_same_rows,
    fail_on_nth_call,
    get_physical_plan,
    collect_rows,
    make_table_df,
)

SPLIT_STEPS = [
    (Warehouse, "attach"),
    (PeriodTable, "create_members"),
    (Warehouse, "rename"),
    (Warehouse, "define_view"),
    (BatchTable, "write"),
]
ROLLOVER_STEPS = [
    (PeriodTable, "create_members"),
    (PeriodTable, "show"),
    (BatchTable, "write"),
]


def assert_table_split(warehouse):
    assert_same_rows(warehouse.read("shifts"), IN_RANGE_ROWS)
    assert_same_rows(warehouse.read("shifts_bck"), IN_RANGE_ROWS + OUT_OF_RANGE_ROWS)
    assert PeriodTable.open(warehouse, "shifts").stored_members() == MEMBERS
    assert collect_rows(warehouse.registry.current().views) == [
        (1, "shifts", 1, date(2014, 6, 30))
    ]


def test_split_publishes_members_and_keeps_backup(warehouse):
    table = shifts.create_partitioned_table(warehouse)
    assert_table_split(warehouse)
    counts_df = split.manifest(table).select("member_name", "row_count")
    assert_same_rows(counts_df, zip(MEMBERS, [1, 2, 0], strict=True))

    shifts.split(warehouse)
    assert_table_split(warehouse)
    assert warehouse.log.read().isEmpty()


def test_split_preserves_schema_and_rows(spark, warehouse, sample_root):
    data_dir = f"{sample_root}/sf0.001"
    name = "device_sessions"
    source_df = read_table(spark, data_dir, name)
    spec = SplitSpec(7, APRIL, datetime(2016, 1, 1))
    warehouse.attach(name, table_path(data_dir, name), source_df.schema)
    view_df = split.split_table(
        warehouse, name, ["session_id"], "created_on", spec
    ).view()
    assert view_df.dtypes == source_df.dtypes
    excluded_df = rows_left_behind(source_df, "created_on", spec).drop("reason")
    assert_same_rows(view_df.union(excluded_df), source_df)


@pytest.mark.parametrize(
    "may_rows",
    [
        [(2, MAY, 21), IN_RANGE_ROWS[2]],
        [IN_RANGE_ROWS[1], (None, shifts.END_OF_MAY, 2)],
        [IN_RANGE_ROWS[1]],
        [],
    ],
    ids=["changed value", "moved null", "lost row", "lost all"],
)
def test_verify_split_detects_mismatched_member(spark, warehouse, may_rows):
    original_df = create_local_df(
        spark, [IN_RANGE_ROWS[0], *may_rows, *OUT_OF_RANGE_ROWS], shifts.SCHEMA
    )
    result_df = split.verify_split(
        shifts.create_partitioned_table(warehouse), original_df
    ).orderBy("member_name")
    assert [row.intact for row in result_df.collect()] == [True, False, True]


@pytest.mark.parametrize("step", SPLIT_STEPS, ids=lambda step: step[1])
def test_interrupted_split_completes_on_retry(warehouse, monkeypatch, step):
    shifts.create(warehouse)
    fail_on_nth_call(monkeypatch, *step, Stop())
    with pytest.raises(Stop):
        shifts.split(warehouse)
    shifts.split(warehouse)
    assert_table_split(warehouse)


@pytest.mark.parametrize("step", SPLIT_STEPS, ids=lambda step: step[1])
def test_failed_split_rolls_back_and_logs_error(warehouse, monkeypatch, step):
    shifts.create(warehouse)
    fail_on_nth_call(monkeypatch, *step, OSError("disk full"))
    with pytest.raises(OSError):
        shifts.split(warehouse)
    assert shifts.list_table_names(warehouse) == {"shifts"}
    assert_same_rows(warehouse.read("shifts"), IN_RANGE_ROWS + OUT_OF_RANGE_ROWS)
    assert warehouse.registry.layout("shifts") is None
    log_entries = collect_rows(warehouse.log.read(), "module_name", "log_text")
    assert log_entries == [("split", "split of 'shifts' undone: disk full")]


@pytest.mark.parametrize(
    ("extra", "bad_rows"), [((1, APRIL, 10), 2), ((None, MAY, 0), 1)]
)
def test_key_violation_aborts_split(warehouse, extra, bad_rows):
    shifts.create(warehouse, [*IN_RANGE_ROWS, extra])
    with pytest.raises(split.KeyViolationError) as exc_info:
        shifts.split(warehouse)
    assert exc_info.value.bad_rows == bad_rows
    assert shifts.list_table_names(warehouse) == {"shifts"}

    keyless_table = split.split_table(warehouse, "shifts", [], "at", shifts.SPEC)
    assert_same_rows(keyless_table.view(), [*IN_RANGE_ROWS, extra])


@pytest.mark.parametrize(
    ("name", "key", "date_column", "complaint"),
    [
        ("nothing", "id", "at", "no table nothing"),
        ("shifts", "nope", "at", "no column nope"),
        ("shifts", "id", "cents", "not a date"),
    ],
)
def test_split_validates_arguments(warehouse, name, key, date_column, complaint):
    shifts.create(warehouse)
    with pytest.raises(ValueError, match=complaint):
        split.split_table(warehouse, name, [key], date_column, shifts.SPEC)


@pytest.mark.parametrize("taken", ["shifts_bck", "shifts_members"])
def test_split_does_not_overwrite_existing_tables(warehouse, taken):
    shifts.create(warehouse)
    shifts.create(warehouse, OUT_OF_RANGE_ROWS, name=taken)
    with pytest.raises(ValueError, match="taken"):
        shifts.split(warehouse)
    assert_same_rows(warehouse.read(taken), OUT_OF_RANGE_ROWS)


def test_resplit_with_different_spec_is_rejected(warehouse):
    shifts.create_partitioned_table(warehouse)
    with pytest.raises(ValueError, match="did not make"):
        split.split_table(warehouse, "shifts", ["id"], "at", SplitSpec(3, APRIL, JULY))
    assert_table_split(warehouse)


def test_managed_partitioned_source_remains_readable_as_backup(spark, warehouse):
    df = create_local_df(spark, IN_RANGE_ROWS + OUT_OF_RANGE_ROWS, shifts.SCHEMA)
    df.write.partitionBy("cents").saveAsTable(warehouse.qualified("shifts"))
    shifts.split(warehouse)
    assert_table_split(warehouse)


def test_split_supports_date_column_in_key(spark, warehouse):
    rows = [("a", date(2014, 4, 30)), ("a", date(2014, 5, 1))]
    df = create_local_df(spark, rows, "`the id` string, day date")
    df.write.saveAsTable(warehouse.qualified("t"))
    table = split.split_table(warehouse, "t", ["the id", "day"], "day", shifts.SPEC)
    assert collect_rows(split.read_range(table, MAY, JULY)) == [
        (*rows[1], "t_2014_05_05")
    ]


def test_read_range_prunes_partitions(warehouse):
    result_df = split.read_range(
        shifts.create_partitioned_table(warehouse), MAY, shifts.END_OF_MAY
    )
    assert collect_rows(result_df) == [(2, MAY, 20, "shifts_2014_05_05")]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert "GreaterThanOrEqual(at" in get_physical_plan(result_df)


def test_read_range_finds_misplaced_rows_in_imported_table(spark, warehouse):
    df = create_local_df(
        spark, [(1, MAY, 0, MEMBERS[0])], f"{shifts.SCHEMA}, member_name string"
    )
    members = shifts.SPEC.members("shifts")
    table = split.import_table(warehouse, "shifts", ["id"], "at", df, members)
    assert_same_rows(split.read_range(table, MAY, JULY), df)


def test_union_view_matches_columns_by_name(spark, warehouse):
    shifts.create(warehouse, IN_RANGE_ROWS, name="a")
    reordered_df = warehouse.read("a").selectExpr("cents", "1 AS extra", "at", "id")
    reordered_df.write.saveAsTable(warehouse.qualified("b"))
    view_df = split.union_view(
        warehouse, "both", ["a", "b"], warehouse.read("a").schema
    )
    assert_same_rows(view_df, IN_RANGE_ROWS * 2)


def assert_rolled_over_once(warehouse):
    table = PeriodTable.open(warehouse, "shifts")
    registry = warehouse.registry.current()
    assert table.stored_members() == [*MEMBERS, "shifts_2014_07_07"]
    assert [member.member_name for member in table.members()] == table.stored_members()
    assert collect_rows(registry.views.where("view_id = 1"), "last_date") == [
        (date(2014, 7, 31),)
    ]
    assert (
        audit_members(registry.members, registry.views)
        .where("registry_fit <> 'ok'")
        .isEmpty()
    )


def test_rollover_updates_only_named_view_when_due(warehouse):
    shifts.create_partitioned_table(warehouse)
    other_table = shifts.create_partitioned_table(warehouse, "other")
    assert rollover.roll_forward(warehouse, date(2014, 6, 20)).isEmpty()
    rollover.roll_forward(
        warehouse, date(2014, 6, 20), lead_days=11, view_name="shifts"
    )
    assert_rolled_over_once(warehouse)
    assert len(other_table.stored_members()) == 3


@pytest.mark.parametrize("step", ROLLOVER_STEPS, ids=lambda step: step[1])
def test_interrupted_rollover_keeps_old_registry_and_can_be_retried(
    warehouse, monkeypatch, step
):
    table = shifts.create_partitioned_table(warehouse)
    fail_on_nth_call(monkeypatch, *step, Stop())
    with pytest.raises(Stop):
        rollover.roll_forward(warehouse, date(2014, 6, 21))
    assert len(table.members()) == 3
    rollover.roll_forward(warehouse, date(2014, 6, 21))
    assert_rolled_over_once(warehouse)


def test_catch_up_creates_all_due_periods(warehouse):
    table = shifts.create_partitioned_table(warehouse)
    assert (
        rollover.roll_forward(warehouse, date(2014, 9, 21), catch_up=True).count() == 4
    )
    assert rollover.roll_forward(warehouse, date(2014, 9, 21), catch_up=True).isEmpty()
    assert table.stored_members()[-1] == "shifts_2014_10_10"


def test_provision_periods_is_idempotent(warehouse):
    table = shifts.create_partitioned_table(warehouse)
    requested_members = SplitSpec(1, MAY, date(2014, 8, 1)).members("shifts")
    assert (
        rollover.provision_periods(table, requested_members) == requested_members[-1:]
    )
    assert rollover.provision_periods(table, requested_members) == []
    assert_rolled_over_once(warehouse)
    assert_same_rows(table.view(), IN_RANGE_ROWS)


@pytest.mark.parametrize("by_roll", [False, True], ids=["provision", "roll"])
def test_new_member_excludes_unregistered_rows_with_same_member_name(
    spark, warehouse, by_roll
):
    table = shifts.create_partitioned_table(warehouse)
    unregistered_row = (9, MAY, 0)
    (july_member,) = SplitSpec(1, JULY, date(2014, 8, 1)).members("shifts")
    table.insert(
        create_local_df(
            spark,
            [(*unregistered_row, july_member[0])],
            f"{shifts.SCHEMA}, member_name string",
        )
    )
    if by_roll:
        rollover.roll_forward(warehouse, date(2014, 6, 21))
    else:
        rollover.provision_periods(table, [july_member])
    for current_table in (
        table,
        PeriodTable.open(Warehouse.scratch(spark, warehouse.root), "shifts"),
    ):
        assert current_table.members()[-1] == july_member
        assert_same_rows(current_table.view(), IN_RANGE_ROWS)
        assert collect_rows(current_table.rows().where("id = 9")) == [
            (*unregistered_row, "shifts_2014_07_07_unlisted")
        ]


def test_rollover_reports_broken_view_and_continues(spark, warehouse, monkeypatch):
    shifts.create_partitioned_table(warehouse)
    broken_table = shifts.create_partitioned_table(warehouse, "other")
    warehouse.detach("other")
    spark.range(1).write.saveAsTable(warehouse.qualified("other"))

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.registry, "entry", pytest.fail)
        result_df = rollover.roll_forward(warehouse, date(2014, 6, 21))
    assert collect_rows(result_df.where("failure IS NOT NULL"), "view_name") == [
        ("other",)
    ]
    assert collect_rows(warehouse.log.read(), "module_name", "detail") == [
        ("rollover", "other")
    ]
    assert len(broken_table.members()) == len(broken_table.stored_members()) == 3
    assert_rolled_over_once(warehouse)


def test_members_are_written_in_date_order(spark, warehouse):
    shifts.create(
        warehouse, [(n, datetime(2014, 5, 1 + 7 * n % 31), 0) for n in range(31)]
    )
    timestamps = collect_rows(shifts.split(warehouse).view(), "at")
    assert timestamps == sorted(timestamps)


def test_audit_flags_members_ending_before_registered_last_date(spark):
    members = [
        (name, "shifts", *bounds)
        for name, *bounds in shifts.SPEC.members("shifts")[::2]
    ]
    audit_df = audit_members(
        make_table_df(spark, "view_members", members),
        make_table_df(spark, "view_control", [(1, "shifts", 1, date(2014, 7, 1))]),
    )
    findings_df = audit_df.select("gap_days", "fit", "registry_fit")
    assert_same_rows(findings_df, [(None, "first", "ok"), (31, "gap", "short")])
