"""Tests that streaming results are unaffected by micro-batch boundaries and retries."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyard.operators.listener import Listener
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.operators.messages import ListenerSettings, Loader
from tallyard.plans import discover_jobs, list_jobs_with_sql, get_reference_sql, streams
from tallyard.sources.batches import MergedTable, format_batch_name
from tallyard.sources.tables import SCHEMAS, read_table
from tallyard.streaming.feed import split_into_ranges, play_back, read_file_stream
from tallyard.streaming.index import BatchIndex
from tallyard.streaming.ingest import ListenerStream
from tallyard.streaming.uploads import AppendAndRollStream
from tests import awkward_tables, plain_listener, shifts
from tests.support import (
    DATA,
    END,
    Stop,
    assert_same_rows,
    make_message_body,
    fail_on_nth_call,
    make_queue_df,
    run_sql,
)

STREAM_JOB_NAMES = [
    name for name, job in discover_jobs().items() if job.__module__ == streams.__name__
]
ORDER_INDEPENDENT_JOBS = {"stream_device_status", "stream_period_totals"}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("streams"), seed=2)


def assert_expected_result(spark, data_dir, job_name):
    if job_name in list_jobs_with_sql():
        expected = [
            row.values()
            for row in run_sql(data_dir, get_reference_sql(job_name)).to_pylist()
        ]
    else:
        expected = getattr(plain_listener, job_name)(data_dir)
    assert_same_rows(getattr(streams, job_name)(spark, data_dir), expected)


@pytest.mark.parametrize("name", STREAM_JOB_NAMES)
def test_stream_handles_uneven_batches_and_crash_before_commit(
    spark, tmp_path, monkeypatch, tables, name
):
    def play_back_with_crashes(job, df, position):
        table = df.toArrow().sort_by(position)
        positions = table[position].to_pylist()
        if name in ORDER_INDEPENDENT_JOBS:
            table = table.take(Random(0).sample(range(len(table)), len(table)))
        # If the input has duplicates, put a batch boundary between two of them.
        duplicate_indices = (
            n for n in range(100, len(table)) if positions[n - 1] == positions[n]
        )
        boundary = next(duplicate_indices, 150)
        original_save, crashed_batches = job.save, []

        def save_then_crash(batch_df, batch):
            original_save(batch_df, batch)
            if int(batch) in (1, 3) and batch not in crashed_batches:
                crashed_batches.append(batch)
                raise RuntimeError("stopped before the batch was committed")

        job.save = save_then_crash
        for file_index, (start, end) in enumerate(
            pairwise([0, 1, boundary, boundary, len(table)])
        ):
            pq.write_table(table[start:end], tmp_path / f"{file_index}.parquet")
            try:
                job.start(
                    read_file_stream(spark, str(tmp_path), df.schema)
                ).awaitTermination()
            except StreamingQueryException as error:
                assert "stopped before the batch" in str(error)
                job.start(
                    read_file_stream(spark, str(tmp_path), df.schema)
                ).awaitTermination()
        assert len(crashed_batches) == 2
        return job.result()

    monkeypatch.setattr(streams, "play_back", play_back_with_crashes)
    assert_expected_result(spark, tables, name)


@pytest.mark.parametrize("name", ["ingest_stream", "stream_drop_resent"])
def test_state_lookup_is_idempotent(spark, monkeypatch, tables, name):
    """Run every lookup twice to simulate a crash between the state lookup and the write."""
    original_look_up = BatchIndex.look_up
    monkeypatch.setattr(
        BatchIndex, "look_up", lambda *args: [original_look_up(*args) for _ in "12"][1]
    )
    assert_expected_result(spark, tables, name)


def test_listener_resumes_after_restart_and_interrupted_replay(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "listener")
    status_body = make_message_body("<Status/>")
    refund_body = make_message_body("<Refunds/>")
    queue_df = make_queue_df(
        spark,
        ("a", END, None),
        ("b", DATA, refund_body),
        ("a", DATA, status_body),
        ("b", DATA, status_body),
    )

    def run_until_idle(job, predicate):
        queue_df.where(predicate).coalesce(1).write.mode("append").parquet(input_dir)
        query = job.start(
            read_file_stream(spark, input_dir, SCHEMAS["queue_messages"]),
            every="1 second",
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    run_until_idle(ListenerStream(spark, output_dir, DEVICE_SETTINGS), "seq <= 2")
    resumed_job = ListenerStream(
        spark, output_dir, DEVICE_SETTINGS.with_loader(Loader("Refunds"))
    )
    fail_on_nth_call(monkeypatch, MergedTable, "replace", Stop())
    with pytest.raises(Stop):
        resumed_job.listener.replay()
    run_until_idle(resumed_job, "seq > 2")

    outcomes_df = resumed_job.result().select("seq", "outcome")
    assert_same_rows(
        outcomes_df, enumerate(["end_dialog", "routed", "after_close", "routed"], 1)
    )
    assert list(tmp_path.glob("listener/states_index/checkpoint/state/*/*/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_folder_written_by_batch_drain(spark, tmp_path):
    job = ListenerStream(spark, str(tmp_path), DEVICE_SETTINGS)
    queue_df = make_queue_df(spark, ("a", END, None), ("b", END, None))
    job.listener.drain(queue_df.where("seq = 1"))
    with pytest.raises(StreamingQueryException, match="needs its own folder"):
        play_back(job, queue_df, "seq", deliveries=1)


def test_out_of_order_upload_is_not_dropped(spark, warehouse):
    table = shifts.create_partitioned_table(warehouse)
    job = AppendAndRollStream(table, "uploads")
    rows = [(7, shifts.MAY, 0), (8, shifts.MAY, 0)]
    uploads_df = shifts.make_incoming_df(spark, *rows).selectExpr(
        "no AS upload_no", "at AS received_at", "*"
    )
    job.save(uploads_df.where("upload_no = 1"), format_batch_name(0))
    job.save(uploads_df, format_batch_name(1))
    assert job.result().count() == 2
    assert_same_rows(table.view(), shifts.IN_RANGE_ROWS + rows)


@pytest.mark.parametrize("as_stream", [False, True], ids=["drain", "stream"])
def test_adding_loaders_incrementally_matches_registering_upfront(
    spark, tmp_path, tables, as_stream
):
    """Register one more loader before each chunk of the queue, with or without a replay."""
    rng = Random(0)
    input_dir = str(tmp_path / "inbox")
    entities = rng.sample([*DEVICE_SETTINGS.entities, "Refunds"], 5)
    queue_df = read_table(spark, tables, "queue_messages")
    for num_loaders, chunk_df in enumerate(
        split_into_ranges(queue_df, "seq", 4), start=2
    ):
        settings = ListenerSettings(
            [Loader(entity) for entity in entities[:num_loaders]]
        )
        job = ListenerStream(spark, str(tmp_path / "listener"), settings)
        if num_loaders > 2 and rng.random() < 0.7:
            job.listener.replay()
        if as_stream:
            chunk_df.write.mode("append").parquet(input_dir)
            job.start(
                read_file_stream(spark, input_dir, queue_df.schema)
            ).awaitTermination()
        else:
            job.listener.drain(chunk_df)
    job.listener.replay()

    reference_listener = Listener(spark, str(tmp_path / "at_once"), settings)
    reference_listener.drain(queue_df)
    assert_same_rows(job.listener.outcomes(), reference_listener.outcomes())
    assert_same_rows(job.listener.states(), reference_listener.states())
