"""Tests that Bloom filtering limits shuffles to candidate rows, using synthetic data."""

from __future__ import annotations

import pytest

from tallyard.operators import sieve
from tallyard.operators.listener import Listener
from tallyard.operators.loaders import DEVICE_SETTINGS
from tallyard.operators.writes import append_rows, build_append_ledger
from tallyard.session import changed_settings
from tallyard.streaming.feed import play_back
from tallyard.streaming.ingest import DropResentStream
from tests.support import DATA, END, assert_same_rows, make_message_body
from tests.test_stream_costs import appender, rows_counted

# Each row has an incompressible text payload.
ROWS, TEXT_BYTES = 2_000, 2_048
LONG_TEXT_SQL = (
    "array_join(transform(sequence(1, 32), n -> sha2(concat(key, '-', n), 256)), '')"
)
TIMESTAMP_SQL = "make_timestamp_ntz(2016, 3, 1, 0, 0, 0)"


def measure_shuffle_ratio(spark, log_dir, job) -> float:
    """Return a job's shuffle bytes as a fraction of total payload size, with auto-broadcast off."""
    shuffle_bytes = []
    no_broadcasts = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, rows_counted(
        spark, log_dir, shuffle_bytes, "Shuffle Bytes Written"
    ):
        job()
    return shuffle_bytes[0] / (ROWS * TEXT_BYTES)


def make_long_messages(spark, key="id", ends="false"):
    return (
        spark.range(ROWS)
        .selectExpr("id", f"{key} AS key")
        .selectExpr(
            "id AS seq",
            f"{TIMESTAMP_SQL} AS enqueued_at",
            "string(id div 10) AS conversation_id",
            f"if({ends}, '{END}', '{DATA}') AS message_type",
            f"format_string('{make_message_body('<Status>%s</Status>')}', {LONG_TEXT_SQL}) AS body",
        )
    )


@pytest.mark.parametrize("words", [1, sieve.WORDS], ids=["overfull", "roomy"])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1_000).selectExpr("nullif(id % 500, 0) AS key", "id")
    predicate = "key IS NULL OR key % 7 = 0"
    candidate_df, unmatched_df = sieve.BroadcastBloomFilter(
        df.where(predicate).select("key")
    ).split(df)
    assert unmatched_df.where(predicate).isEmpty()
    assert_same_rows(candidate_df.union(unmatched_df), df)


def test_listener_shuffles_only_conversations_with_messages_after_close(
    spark, tmp_path
):
    queue_df = make_long_messages(spark, ends="id % 10 = 9 OR id = 5")
    listener = Listener(spark, str(tmp_path / "listener"), DEVICE_SETTINGS)
    assert (
        measure_shuffle_ratio(spark, tmp_path, lambda: listener.drain(queue_df)) < 0.2
    )
    assert_same_rows(listener.quarantine().select("seq"), zip([6, 7, 8, 9]))
    assert_same_rows(listener.outcomes().select(queue_df.columns), queue_df)


def test_append_shuffles_only_rows_with_conflicting_keys(spark, warehouse, tmp_path):
    table = appender(warehouse).table
    incoming_df = (
        spark.range(ROWS)
        .selectExpr("id", "id AS key")
        .selectExpr(
            *(
                f"id AS {name}"
                for name in ("upload_no", "device_id", "session_id", "total_cents")
            ),
            f"id % {ROWS - 10} AS receipt_id",
            *(
                f"{TIMESTAMP_SQL} AS sold_at",
                "'card' AS pay_method",
                f"{LONG_TEXT_SQL} AS remark",
            ),
        )
    )

    def collect_ledger():
        build_append_ledger(
            table, incoming_df, ["upload_no"], table.home(table.members())
        ).collect()

    # Writing the accepted rows shuffles them by member, so only the ledger step is measured.
    assert measure_shuffle_ratio(spark, tmp_path, collect_ledger) < 0.2
    append_rows(table, incoming_df, ["upload_no"], "job")
    assert_same_rows(table.view().select("total_cents"), zip(range(ROWS - 10)))


def test_message_deduplication_shuffles_only_duplicates(spark, tmp_path):
    queue_df = make_long_messages(
        spark, key="CASE id % 100 WHEN 50 THEN id - 1 WHEN 99 THEN 0 ELSE id END"
    )
    job = DropResentStream(spark, str(tmp_path / "job"), state_partitions=2)
    assert (
        measure_shuffle_ratio(spark, tmp_path, lambda: play_back(job, queue_df, "seq"))
        < 0.3
    )
    assert_same_rows(job.result(), queue_df.where("seq % 100 NOT IN (50, 99)"))
