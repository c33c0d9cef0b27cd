"""Tests for draining the queue into persisted tables. All messages are synthetic."""

from __future__ import annotations

import pytest

from tallyard.functions.bodies import shape
from tallyard.operators.listener import Listener, dispatch_messages
from tallyard.operators.loaders import DEVICE_SETTINGS, STRICT_SALES
from tallyard.operators.messages import Loader
from tallyard.sources.batches import BatchTable, MergedTable
from tallyard.sources.error_log import ErrorLog
from tests.support import (
    DATA,
    END,
    ERROR,
    Stop,
    assert_same_rows,
    make_message_body,
    fail_on_nth_call,
    make_queue_df,
    collect_rows,
)

SETTINGS = DEVICE_SETTINGS.with_loader(STRICT_SALES)
REFUNDS_LOADER = Loader(
    "Refunds",
    shape("cents"),
    lambda routed_df: routed_df.select("seq", "payload.cents"),
)

SALE_XML = '<Sale id="1" at="2016-01-01T00:00:00" cents="5"/>'
VALID_BODY = make_message_body(f"<Sales>{SALE_XML}</Sales>")

# (conversation ID, message type, body, expected outcome)
QUEUE_CASES = [
    ("a", DATA, VALID_BODY, "routed"),
    ("a", ERROR, "<Error><Code>1</Code></Error>", "error"),
    ("b", DATA, make_message_body('<Refunds cents="3"/>'), "no_handler"),
    ("a", "Probe", "ping", "other"),
    ("a", END, None, "end_dialog"),
    (
        "c",
        DATA,
        make_message_body(f"<Sales>{SALE_XML}<Sale/></Sales>"),
        "loader_failed",
    ),
    ("a", DATA, VALID_BODY, "after_close"),
    ("b", DATA, VALID_BODY, "after_close"),
    ("b", DATA, "<cut", "after_close"),
    ("b", END, None, "after_close"),
    ("d", DATA, make_message_body("<Status/>"), "routed"),
]


@pytest.fixture
def queue(spark):
    return make_queue_df(spark, *(case[:3] for case in QUEUE_CASES))


@pytest.fixture
def listener(spark, tmp_path):
    return Listener(spark, str(tmp_path / "listener"), SETTINGS)


def assert_queue_drained(listener):
    expected = [(seq, case[2], case[3]) for seq, case in enumerate(QUEUE_CASES, 1)]
    assert_same_rows(listener.outcomes().select("seq", "body", "outcome"), expected)
    assert collect_rows(listener.rows("Sales"), "seq", "total_cents") == [(1, 5)]
    assert_same_rows(
        listener.states().select(
            "conversation_id", "state", "message_count", "after_close_count"
        ),
        [
            ("a", "closed", 5, 1),
            ("b", "errored", 4, 3),
            ("c", "errored", 1, 0),
            ("d", "open", 1, 0),
        ],
    )
    assert_same_rows(
        listener.log.read().select("source_id", "module_name", "log_text"),
        [(3, "listener", "no_handler"), (6, "listener", "loader_failed")],
    )


def test_each_message_is_written_to_exactly_one_table(listener, queue):
    listener.drain(queue)
    listener.drain(queue)
    assert_queue_drained(listener)
    assert collect_rows(listener.loaded("Sales"), "device_id", "body") == [
        (7, VALID_BODY)
    ]
    assert collect_rows(listener.loaded("Status"), "seq") == [(11,)]
    expected_notice = "Service broker error received. Error 1:(null). (%PROC%)"
    assert_same_rows(
        listener.control().select("seq", "detail"), [(2, expected_notice), (5, None)]
    )
    assert_same_rows(
        listener.quarantine().select("seq", "closed_by_seq"),
        [(3, None), (4, None), (6, None), (7, 5), (8, 3), (9, 3), (10, 3)],
    )


def test_drains_growing_queue_incrementally(listener, queue):
    for last_seq in (0, 5, 11):
        listener.drain(queue.where(queue.seq <= last_seq))
    assert_queue_drained(listener)


def test_late_arriving_message_is_loaded_or_quarantined(spark, listener):
    messages = [("a", DATA, VALID_BODY)] * 3 + [
        ("b", DATA, "<cut"),
        ("b", DATA, VALID_BODY),
        ("b", DATA, "<cut"),
    ]
    queue_df = make_queue_df(spark, *messages)
    listener.drain(queue_df.where("seq IN (1, 3, 6)"))
    listener.drain(queue_df)
    expected_outcomes = ["routed"] * 3 + ["after_close"] * 2 + ["malformed_xml"]
    assert_same_rows(
        listener.outcomes().select("seq", "outcome"), enumerate(expected_outcomes, 1)
    )
    assert collect_rows(listener.log.read(), "source_id") == [(6,)]


def test_drain_files_reads_only_new_files(tmp_path, listener, queue, monkeypatch):
    path = str(tmp_path / "the queue")
    batch_sizes = []
    original_drain = listener.drain
    monkeypatch.setattr(
        listener,
        "drain",
        lambda df: [batch_sizes.append(df.count()), original_drain(df)],
    )
    for batch_filter in ("seq IN (1, 2, 3, 11)", "seq BETWEEN 3 AND 10"):
        queue.where(batch_filter).write.mode("append").parquet(path)
        listener.drain_files(path)
    listener.drain_files(path)
    assert batch_sizes == [4, 8, 0]
    assert_queue_drained(listener)


@pytest.mark.parametrize(
    "step",
    [
        (BatchTable, "write"),
        (ErrorLog, "append"),
        (Listener, "_load"),
        (MergedTable, "update"),
    ],
    ids=lambda step: step[1],
)
def test_drain_recovers_from_crash_after_queue_grows(
    listener, queue, monkeypatch, step
):
    fail_on_nth_call(monkeypatch, *step, Stop())
    with pytest.raises(Stop):
        listener.drain(queue.where("seq <= 5"))
    listener.drain(queue)
    assert_queue_drained(listener)


def test_replay_with_new_loader_matches_fresh_run(spark, tmp_path, listener, queue):
    settings_with_refunds = SETTINGS.with_loader(REFUNDS_LOADER)
    fresh_listener = Listener(spark, str(tmp_path / "fresh"), settings_with_refunds)
    fresh_listener.drain(queue)

    listener.drain(queue.where("seq < 10"))
    replay_listener = Listener(spark, listener.folder, settings_with_refunds)
    replay_listener.replay()
    replay_listener.replay()
    replay_listener.drain(queue)

    assert_same_rows(replay_listener.outcomes(), fresh_listener.outcomes())
    assert_same_rows(replay_listener.states(), fresh_listener.states())
    assert_same_rows(replay_listener.rows("Sales"), fresh_listener.rows("Sales"))
    assert collect_rows(replay_listener.rows("Refunds")) == [(3, "3")]
    assert_same_rows(replay_listener.log.read().select("source_id"), [(3,), (6,), (9,)])


def test_dispatch_writes_one_partition_per_registered_entity(spark, tmp_path, queue):
    target = BatchTable(spark, str(tmp_path))
    for _ in range(2):
        dispatch_messages(queue, DEVICE_SETTINGS, target, "first")
    assert_same_rows(target.read().select("seq"), zip([1, 6, 7, 8, 11]))
    partition_dirs = {path.name for path in tmp_path.glob("*/*/entity=*")}
    assert partition_dirs == {"entity=Sales", "entity=Status"}
