"""Check that a listener's incrementally updated tables match batch results despite crashes."""

from __future__ import annotations

from functools import partial

import pytest

from tallyard.operators import live_tables
from tallyard.operators.listener import Listener
from tallyard.operators.loaders import LIVE_SETTINGS
from tallyard.operators.logs import extract_log_templates
from tallyard.plans._setting import receipt_table
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.tables import read_table
from tallyard.streaming.feed import split_into_ranges
from tests import awkward_tables, plain_listener
from tests.support import Stop, assert_same_rows, fail_on_nth_call


def test_live_tables_apply_each_batch_exactly_once(spark, tmp_path, monkeypatch):
    data_dir = awkward_tables.write(tmp_path, seed=3)
    read_input = partial(read_table, spark, data_dir)
    table = receipt_table(spark, data_dir)
    sessions = live_tables.LiveSessions(
        spark, f"{tmp_path}/sessions", read_input("device_sessions")
    )
    stock = live_tables.LiveStock(spark, f"{tmp_path}/stock")
    outbox = live_tables.Outbox(
        spark, f"{tmp_path}/outbox", partial(read_input, "dialog_endpoints")
    )
    sinks = [live_tables.LiveReceipts(table), sessions, stock, outbox]
    log = table.warehouse.log
    listener = Listener(spark, f"{tmp_path}/listener", LIVE_SETTINGS, log, sinks)

    crash_points = [(PeriodTable, "insert"), (live_tables.LiveStock, "__call__")]
    for batch_df, crash_point in zip(
        split_into_ranges(read_input("queue_messages"), "seq", 2),
        crash_points,
        strict=True,
    ):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            fail_on_nth_call(patch, *crash_point, Stop())
            listener.drain(batch_df)
        listener.drain(batch_df)
    listener.replay()

    ledger_columns = ("seq", "sale_no", "receipt_id", "write_status", "member_name")
    ledger_df = table.ledger("appends").read().select(*ledger_columns)
    assert_same_rows(ledger_df, plain_listener.ingest_sales_to_periods(data_dir))
    assert (
        table.rows().count()
        == read_input("stored_receipts").count() + ledger_df.dropna().count()
    )
    sessions_df = sessions.read().select(
        "session_id", "created_on", "closed_on", "device_id"
    )
    assert_same_rows(
        sessions_df, [row[:4] for row in plain_listener.merge_sessions(data_dir)]
    )
    assert sessions.read().dtypes == read_input("device_sessions").dtypes
    assert_same_rows(stock.read(), plain_listener.merge_stock(data_dir))
    expected_replies = [row[:4] for row in plain_listener.error_replies(data_dir)]
    assert_same_rows(outbox.read().drop("description"), expected_replies)

    ingest_errors = [
        entry[3] for entry in plain_listener.error_log(data_dir) if entry[0] == "ingest"
    ]
    templates_df = extract_log_templates(table.warehouse.log.read()).select(
        "template", "entry_count"
    )
    assert_same_rows(
        templates_df, [(text, ingest_errors.count(text)) for text in set(ingest_errors)]
    )
