"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from tallyard.cli import main
from tallyard.operators import writes
from tallyard.operators.listener import Listener
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.sources.period_table import PeriodTable
from tests import shifts
from tests.support import (
    DATA,
    assert_same_rows,
    make_message_body,
    make_queue_df,
    make_table_df,
)


def test_split_and_roll(warehouse, capsys):
    shifts.create(warehouse)
    warehouse_args = [warehouse.database, "--root", warehouse.root]
    period_args = ["--months", "1", "--start", "2014-04-22", "--end", "2014-06-12"]
    main(["split", *warehouse_args, "shifts", "at", "--key", "id", *period_args])
    main(["roll", *warehouse_args, "--as-of", "2014-06-21", "--months", "6"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in (*shifts.MEMBERS, "shifts_2014_07_12"))
    assert_same_rows(warehouse.read("shifts"), shifts.IN_RANGE_ROWS)


def test_upkeep_in_new_process_needs_only_warehouse_root(spark, warehouse):
    updated_row = (1, shifts.APRIL, 99)
    table = shifts.create_partitioned_table(warehouse)
    writes.upsert_rows(
        table, shifts.make_incoming_df(spark, updated_row), ["no"], "job"
    )
    upkeep_args = [
        "upkeep",
        "later",
        "--root",
        warehouse.root,
        "--as-of",
        "2014-06-21",
        "--local",
    ]
    script = (
        "from tallyard.cli import main; from tallyard.session import local_session\n"
        f"main({upkeep_args})\n"
        "print('cents', *local_session().sql('SELECT sum(cents) FROM later.shifts').first())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    assert b"rolled" in stdout and b"cents 159" in stdout
    expected = [updated_row, *shifts.IN_RANGE_ROWS[1:], shifts.OUT_OF_RANGE_ROWS[1]]
    assert_same_rows(PeriodTable.open(warehouse, "shifts").view(), expected)


def test_split_from_files_then_evolve_drain_and_merge(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "receipts")
    queue_path = str(tmp_path / "queue")
    make_table_df(spark, "receipt_backup", [(1, None, *[None] * 5)]).write.parquet(
        source_path
    )
    sale_body = make_message_body(
        '<Sales><Sale id="2" at="2016-01-05T00:00:00" cents="5"/></Sales>'
    )
    make_queue_df(spark, ("a", DATA, sale_body), ("a", DATA, "<cut")).write.parquet(
        queue_path
    )

    table_args = [warehouse.database, "--root", warehouse.root, "receipts"]
    period_args = ["--months", "6", "--start", "2016-01-01", "--end", "2016-07-01"]
    main(
        [
            "split",
            *table_args,
            "sold_at",
            "--source",
            source_path,
            "--key",
            "receipt_id",
            *period_args,
        ]
    )
    main(
        [
            "evolve",
            *table_args,
            "--rename",
            "total_cents",
            "cents",
            "--add",
            "checked boolean",
        ]
    )
    sink_args = [
        "--warehouse",
        warehouse.database,
        warehouse.root,
        "--receipts",
        "receipts",
    ]
    main(["drain", str(tmp_path / "listener"), "--queue", queue_path, *sink_args])
    main(["merge", *table_args])
    assert_same_rows(
        warehouse.read("receipts").select("receipt_id", "cents"), [(1, None), (2, 5)]
    )
    assert_same_rows(warehouse.log.read().select("log_text"), [("malformed_xml",)])


def test_drain_listen_and_replay(spark, tmp_path):
    queue_path = str(tmp_path / "queue")
    make_queue_df(spark, ("a", "Till", make_message_body("<Refunds/>"))).write.parquet(
        queue_path
    )
    for command, source_flag in (("drain", "--queue"), ("listen", "--inbox")):
        listener_dir = str(tmp_path / command)
        listener = Listener(spark, listener_dir, DEVICE_SETTINGS)
        main([command, listener_dir, source_flag, queue_path, "--data-type", "Till"])
        assert_same_rows(listener.outcomes().select("outcome"), [("no_handler",)])
        main(["replay", listener_dir, "--data-type", "Till", "--accept", "Refunds"])
        assert_same_rows(listener.outcomes().select("outcome"), [("routed",)])


def test_list_and_run(spark, sample_root, tmp_path, capsys):
    main(["list"])
    assert "split_table: Split the sessions" in capsys.readouterr().out
    main(
        [
            "run",
            "due_views",
            f"{sample_root}/sf0.001",
            "--output",
            str(tmp_path / "due"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "due")).count() > 0
