"""Changing a table's columns, undoing its split, and daily upkeep from later sessions."""

from __future__ import annotations

from datetime import date

import pytest

from tallyard.operators import maintenance, rollover, upkeep, writes
from tallyard.operators.reshape import evolve_columns, undo_split
from tallyard.session import create_local_df
from tallyard.sources.batches import BatchTable
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.warehouse import Warehouse
from tests import shifts
from tests.shifts import (
    APRIL,
    CORRECTION_SCHEMA,
    IN_RANGE_ROWS,
    JULY,
    OUT_OF_RANGE_ROWS,
)
from tests.support import Stop, assert_same_rows, fail_on_nth_call, collect_rows

# The new column takes the name that the renamed one gives up.
SCHEMA_CHANGE = {"rename": {"cents": "amount"}, "add": "cents string"}
EVOLVED_ROWS = [(*row, None) for row in IN_RANGE_ROWS]
ROLLBACK_STEPS = [
    (BatchTable, "write", 1),
    (Warehouse, "attach", 1),
    (BatchTable, "write", 3),
]


@pytest.fixture
def table(warehouse):
    return shifts.create_partitioned_table(warehouse)


def later(warehouse):
    """The same folder as a session with an empty catalog finds it."""
    return Warehouse.scratch(warehouse.spark, warehouse.root)


def test_changed_columns_last_through_every_later_job(spark, warehouse, table):
    for _ in range(2):
        evolve_columns(table, **SCHEMA_CHANGE)
    rollover.roll_forward(warehouse, date(2014, 6, 30))
    rows = [(7, JULY, 1, "new"), (1, APRIL, 2, "changed")]
    incoming = create_local_df(
        spark, rows, "id long, at timestamp_ntz, amount long, cents string"
    )
    writes.append_rows(table, incoming, ["id"], "job")
    writes.upsert_rows(table, incoming.where("id = 1"), ["id"], "job")
    maintenance.repartition_table(table, 2, ["amount"])

    reopened = PeriodTable.open(later(warehouse), "shifts")
    assert reopened.view().columns == incoming.columns
    assert_same_rows(reopened.view(), rows + EVOLVED_ROWS[1:])
    whole = undo_split(reopened.warehouse, "shifts")
    assert_same_rows(
        whole, rows + EVOLVED_ROWS[1:] + [(*row, None) for row in OUT_OF_RANGE_ROWS]
    )


def test_refused_changes_leave_the_table_alone(table):
    refused = [
        ({"id": "key"}, "", "cannot be changed"),
        ({"at": "time"}, "", "cannot be changed"),
        ({"nope": "x"}, "", "no column nope"),
        ({"cents": "ID"}, "", "in use"),
        ({"cents": "x"}, "x int", "in use"),
        ({}, "Cents bigint", "in use"),
        ({}, "member_name string", "in use"),
    ]
    for rename, add, complaint in refused:
        with pytest.raises(ValueError, match=complaint):
            evolve_columns(table, rename, add)
    assert table.view().columns == ["id", "at", "cents"]
    assert table.warehouse.log.read().select("log_id").distinct().count() == len(
        refused
    )


@pytest.mark.parametrize(
    "step",
    [(BatchTable, "write"), (PeriodTable, "_alter"), (Warehouse, "define_view")],
    ids=str,
)
def test_a_stopped_change_shows_the_old_columns_and_can_be_repeated(
    table, monkeypatch, step
):
    fail_on_nth_call(monkeypatch, *step, Stop())
    with pytest.raises(Stop):
        evolve_columns(table, **SCHEMA_CHANGE)
    assert_same_rows(table.view(), IN_RANGE_ROWS)
    evolve_columns(table, **SCHEMA_CHANGE)
    assert_same_rows(table.view(), EVOLVED_ROWS)


def test_undoing_keeps_later_changes_and_repeats_no_backfilled_row(
    spark, warehouse, table
):
    deletion = create_local_df(
        spark, [(1, "delete", 1, APRIL, None, None)], CORRECTION_SCHEMA
    )
    writes.apply_corrections(table, deletion, "job")
    upkeep.run_daily_maintenance(warehouse, date(2014, 6, 30))
    for session in (warehouse, warehouse, later(warehouse)):
        assert_same_rows(
            undo_split(session, "shifts"), IN_RANGE_ROWS[1:] + OUT_OF_RANGE_ROWS
        )
        assert not session.is_view("shifts")
    assert warehouse.registry.current().rows().isEmpty()


@pytest.mark.parametrize(
    "step", ROLLBACK_STEPS, ids=lambda step: f"{step[1]}-{step[2]}"
)
def test_a_failed_undo_leaves_the_view_and_a_stopped_one_resumes(
    warehouse, table, monkeypatch, step
):
    for error in (OSError("disk full"), Stop()):
        assert warehouse.is_view("shifts")
        assert_same_rows(table.view(), IN_RANGE_ROWS)
        with monkeypatch.context() as patch, pytest.raises(type(error)):
            fail_on_nth_call(patch, step[0], step[1], error, call=step[2])
            undo_split(warehouse, "shifts")
    assert_same_rows(undo_split(warehouse, "shifts"), IN_RANGE_ROWS + OUT_OF_RANGE_ROWS)
    assert collect_rows(warehouse.log.read(), "log_text") == [
        ("merge of 'shifts' undone: disk full",)
    ]


@pytest.mark.parametrize("step", ["insert", "commit"])
def test_the_next_upkeep_fills_what_a_stopped_one_left(
    warehouse, table, monkeypatch, step
):
    fail_on_nth_call(monkeypatch, PeriodTable, step, Stop())
    with pytest.raises(Stop):
        upkeep.run_daily_maintenance(later(warehouse), date(2014, 6, 21))
    statuses = upkeep.run_daily_maintenance(
        next_day := later(warehouse), date(2014, 6, 22)
    )
    assert collect_rows(statuses, "status", "last_date") == [
        ("not_due", date(2014, 7, 31))
    ]
    assert_same_rows(next_day.read("shifts"), [*IN_RANGE_ROWS, OUT_OF_RANGE_ROWS[1]])
