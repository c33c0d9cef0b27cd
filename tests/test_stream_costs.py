"""Tests that per-batch cost does not grow with history and bodies are not reparsed or reshuffled."""

from __future__ import annotations

import re
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest

from tallyard.operators.listener import Listener
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.operators.periods import SplitSpec
from tallyard.operators.split import import_table
from tallyard.session import changed_settings
from tallyard.sources import files, scratch
from tallyard.sources.tables import SCHEMAS, read_table
from tallyard.streaming.feed import read_file_stream
from tallyard.streaming.ingest import ListenerStream
from tallyard.streaming.monitors import ErrorContextStream
from tallyard.streaming.uploads import AppendAndRollStream, PeriodTotalsStream
from tests.support import DATA, ERROR, make_message_body, make_table_df

BATCHES, ROWS = 12, 200


@contextmanager
def rows_counted(spark, folder: Path, counts: list, metric: str):
    """Capture the Spark event log for a block and append a task metric's total to `counts`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{len(counts)}"
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    event_logger = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    event_logger.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(event_logger)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(event_logger)
        event_logger.stop()
    counts.append(
        sum(map(int, re.findall(rf'"{metric}":(\d+)', (folder / log_name).read_text())))
    )


def make_synthetic_batch(spark, batch_id):
    """Build rows usable as messages or uploads, with a distinct month and key range per batch."""
    timestamp_expr = f"make_timestamp_ntz(2016, {batch_id + 1}, 15, 0, id % 60, 0)"
    return spark.range(
        batch_id * ROWS, (batch_id + 1) * ROWS, numPartitions=1
    ).selectExpr(
        *(
            f"id AS {name}"
            for name in "seq upload_no receipt_id device_id session_id".split()
        ),
        *(
            f"{timestamp_expr} AS {name}"
            for name in ("enqueued_at", "received_at", "sold_at")
        ),
        "if(id % 3 = 0, 'always', string(id div 10)) AS conversation_id",
        f"if(id % 7 = 0, '{ERROR}', '{DATA}') AS message_type",
        f"if(id % 30 = 1, '<cut', '{make_message_body('<Status/>')}') AS body",
        *("'card' AS pay_method", "100L AS total_cents", "'' AS remark"),
    )


def appender(warehouse):
    members = SplitSpec(1, date(2016, 1, 1), date(2017, 2, 1)).members("receipts")
    empty_df = make_table_df(warehouse.spark, "stored_receipts", [])
    table = import_table(
        warehouse, "receipts", ["receipt_id"], "sold_at", empty_df, members
    )
    return AppendAndRollStream(table, "uploads")


STREAM_FACTORIES = {
    "listener": lambda w: ListenerStream(
        w.spark, w.root, DEVICE_SETTINGS, state_partitions=2
    ),
    "period totals": lambda w: PeriodTotalsStream(w.spark, w.root, state_partitions=2),
    "error context": lambda w: ErrorContextStream(w.spark, w.root),
    "append and roll": appender,
}


@pytest.mark.parametrize("name", STREAM_FACTORIES)
def test_records_read_per_batch_do_not_grow_with_history(
    spark, warehouse, tmp_path, name
):
    input_dir = str(tmp_path / "inbox")
    job = STREAM_FACTORIES[name](warehouse)
    counts = []
    for batch_id in range(BATCHES):
        make_synthetic_batch(spark, batch_id).write.mode("append").parquet(input_dir)
    original_save = job.save
    scratch_dir = scratch.new_scratch_path(spark, "any").rpartition("/")[0]
    staged_before = files.glob_paths(spark, f"{scratch_dir}/*")

    def save_with_metrics(df, batch):
        with rows_counted(spark, tmp_path, counts, "Records Read"):
            original_save(df, batch)

    job.save = save_with_metrics
    table_name = (
        "queue_messages" if name in ("listener", "error context") else "receipt_uploads"
    )
    job.start(
        read_file_stream(spark, input_dir, SCHEMAS[table_name], files_per_batch=1)
    ).awaitTermination()
    assert len(counts) == BATCHES and ROWS <= counts[-1] <= 1.1 * counts[2]
    assert files.glob_paths(spark, f"{scratch_dir}/*") == staged_before


def test_backlog_is_split_into_micro_batches_and_parsed_once(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = ListenerStream(spark, str(tmp_path), DEVICE_SETTINGS)
    for batch_id in range(2):
        make_synthetic_batch(spark, batch_id).write.mode("append").parquet(input_dir)
    query = job.start(
        read_file_stream(spark, input_dir, SCHEMAS["queue_messages"], bytes_per_batch=1)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [ROWS, ROWS]
    assert query._jsq.explainInternal(False).count("ArrowEvalPython") == 1
    assert job.result().count() == 2 * ROWS


def test_drain_shuffles_each_message_about_once(spark, sample_root, tmp_path):
    queue_df = read_table(spark, f"{sample_root}/sf0.01", "queue_messages")
    counts = []
    no_broadcasts = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, rows_counted(
        spark, tmp_path, counts, "Shuffle Records Written"
    ):
        Listener(spark, str(tmp_path), DEVICE_SETTINGS).drain(queue_df)
    assert counts[0] < 1.6 * queue_df.count()
