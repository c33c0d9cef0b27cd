"""Tests for batch tables, the error log and scratch storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyard.functions.quoting import identifier, quote_literal
from tallyard.session import collect_bounded, run_concurrently, create_local_df
from tallyard.sources import files, scratch
from tallyard.sources.batches import BatchTable, MergedTable, format_batch_name
from tallyard.sources.error_log import ErrorLog
from tests.support import Stop, assert_same_rows, fail_on_nth_call, collect_rows


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, files, "write_text", Stop(), call=2)
    with pytest.raises(Stop):
        table.write("a/b *", spark.range(5))
    assert table.last() is None

    table.write("a/b *", spark.range(2))
    table.write("a/b *", spark.range(9))
    table.write("c", spark.range(2, 3))
    assert list(table.backwards()) == ["c", "a/b *"]
    assert_same_rows(table.read(), spark.range(3))


def test_partition_columns_keep_type_and_position(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    df = create_local_df(spark, [("007", 1, 2)], "part string, batch int, attempt int")
    assert table.write("empty", df.limit(0), ["part"]).dtypes == df.dtypes
    table.write("filled", df, ["part"])
    assert collect_rows(table.read()) == [("007", 1, 2)]


def test_compaction_bounds_live_batch_count(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    table = MergedTable(spark, str(tmp_path), sum_counts, fold_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.update(
            format_batch_name(batch_id), spark.range(batch_id + 1).groupBy("id").count()
        )
        assert len(table.live_batches()) <= 2
    assert_same_rows(table.read(), [(key, 5 - key) for key in range(5)])


def test_error_log_skips_existing_entries(spark, tmp_path):
    log = ErrorLog(spark, str(tmp_path))
    for count in (2, 3):
        log.append_missing(
            spark.range(count).selectExpr("'split' AS origin", "id AS source_id")
        )
    assert_same_rows(log.read().select("source_id"), spark.range(3))


def test_stage_writes_under_checkpoint_folder(spark):
    checkpoint_dir = files.qualify_path(spark, scratch.get_checkpoint_folder(spark))
    staged_paths = scratch.stage(spark.range(3)).inputFiles()
    assert all(
        files.qualify_path(spark, path).startswith(f"{checkpoint_dir}/")
        for path in staged_paths
    )


def test_temporary_stages_are_deleted_on_exit(spark):
    with scratch.temporary_stages(spark) as retain:
        (staged_df,) = run_concurrently(spark, [lambda: scratch.stage(spark.range(3))])
        retained_df = retain(staged_df)
        paths = staged_df.inputFiles()
    assert not any(files.exists(spark, path) for path in paths)
    assert retained_df.count() == 3


def test_local_session_gets_default_checkpoint_folder_without_mutation():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch.get_checkpoint_folder(
        SimpleNamespace(conf={}, sparkContext=context)
    ).startswith("file:")


def test_cluster_session_requires_checkpoint_folder():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_cluster_session({}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_quoting_round_trips_special_characters(spark):
    text = "it's \\' \"a\" ${spark.master} {x}\n%_"
    row = spark.sql(f"SELECT {quote_literal(text)} AS {identifier('a `b`.c')}").first()
    assert row.asDict() == {"a `b`.c": text}
