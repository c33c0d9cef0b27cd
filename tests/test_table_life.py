"""Model-based test: run table operations in random order and compare against an in-memory dict."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from tallyard.functions.calendar import last_covered_day
from tallyard.operators import maintenance, rollover, writes
from tallyard.operators.checks import audit_members
from tallyard.operators.split import require_ranges
from tallyard.session import create_local_df
from tests import shifts
from tests.support import assert_same_rows


class TableLifecycleModel:
    """Apply each operation to the real table and to ``live``, the expected key-to-amount mapping."""

    def __init__(self, warehouse, seed):
        self.table = shifts.create_partitioned_table(warehouse)
        self.random = Random(seed)
        self.live = {row[:2]: row[2] for row in shifts.IN_RANGE_ROWS}
        self.archived = {}

    def append(self, job_name):
        rows = self._rows()
        writes.append_rows(
            self.table,
            shifts.make_incoming_df(self.table.spark, *rows),
            ["no"],
            job_name,
        )
        for row in filter(self._is_covered, rows):
            self.live.setdefault(row[:2], row[2])

    def upsert(self, job_name):
        rows = self._rows()
        writes.upsert_rows(
            self.table,
            shifts.make_incoming_df(self.table.spark, *rows),
            ["no"],
            job_name,
        )
        self.live |= {row[:2]: row[2] for row in filter(self._is_covered, rows)}

    def correct(self, job_name):
        missing_keys = [(0, shifts.MAY), (9, shifts.MAY)]
        delete_key, source_key = self.random.sample([*self.live, *missing_keys], 2)
        target_key = (source_key[0], self._time())
        correction_rows = [
            (1, "delete", *delete_key, None, None),
            (2, "update", *source_key, target_key[1], None),
        ]
        corrections_df = create_local_df(
            self.table.spark, correction_rows, shifts.CORRECTION_SCHEMA
        )
        writes.apply_corrections(self.table, corrections_df, job_name)
        if (
            source_key in self.live
            and target_key not in self.live
            and self._is_covered(target_key)
        ):
            self.live[target_key] = self.live.pop(source_key)
        self.live.pop(delete_key, None)

    def roll(self, _job_name):
        rollover.roll_forward(
            self.table.warehouse, last_covered_day(self.table.members())
        )

    def resplit(self, _job_name):
        maintenance.repartition_table(self.table, self.random.randint(1, 3), ["cents"])

    def compact(self, job_name):
        maintenance.compact_members(self.table, job_name)

    def retire(self, job_name):
        self.roll(job_name)
        cutoff = self.table.members()[0].range_end
        archive = maintenance.archive_old_periods(self.table, cutoff, keep_months=0)
        for key in [key for key in self.live if key[1].date() < cutoff]:
            self.archived[key] = self.live.pop(key)
        assert_same_rows(
            archive.view(), [(*key, cents) for key, cents in self.archived.items()]
        )

    def _time(self):
        return datetime(2014, self.random.randint(3, 11), 1)

    def _rows(self):
        return [(self.random.randint(1, 3), self._time(), cents) for cents in range(12)]

    def _is_covered(self, row):
        members = self.table.members()
        return members[0].range_start <= row[1].date() <= last_covered_day(members)


@pytest.mark.parametrize("seed", range(2))
def test_random_job_order_keeps_rows_ranges_and_registry_consistent(warehouse, seed):
    model = TableLifecycleModel(warehouse, seed)
    operations = 2 * [
        model.append,
        model.upsert,
        model.correct,
        model.resplit,
        model.compact,
        model.retire,
    ]
    for index, operation in enumerate(model.random.sample(operations, len(operations))):
        operation(str(index))
        assert_same_rows(
            model.table.view(), [(*key, cents) for key, cents in model.live.items()]
        )

    require_ranges(model.table, model.table.members())
    registry = warehouse.registry.current()
    audit_df = audit_members(registry.members, registry.views).where(
        "view_name = 'shifts'"
    )
    assert audit_df.where("gap_days <> 0 OR registry_fit <> 'ok'").isEmpty()
