"""Tests for skew-resistant operators and the physical plans of the jobs that use them."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyard.operators import loaders, ordered
from tallyard.operators.error_context import error_context
from tallyard.operators.forest import find_roots
from tallyard.operators.messages import run_loader
from tallyard.operators.skew import skew_aware_join
from tallyard.plans import discover_jobs
from tallyard.session import create_local_df
from tallyard.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def shuffling(spark):
    """Disable auto-broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key in settings:
        spark.conf.unset(key)


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(shuffling, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    fact_df = shuffling.range(9_000).selectExpr(key_expr, "id")
    lookup_df = shuffling.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    salted_df = skew_aware_join(fact_df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(shuffling, hot):
    fact_df = shuffling.range(200_000).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS key", "id"
    )
    lookup_df = shuffling.range(200_000).selectExpr("id AS key", "-id AS value")
    assert get_largest_partition_share(fact_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_largest_partition_share(
            skew_aware_join(fact_df, lookup_df, ["key"], ["id"])
        )
        < 0.25
    )


def test_salted_join_rejects_mismatched_key_types_and_full_join(spark):
    with pytest.raises(TypeError):
        skew_aware_join(
            spark.range(1), spark.range(1).selectExpr("INT(id) AS id"), ["id"], ["id"]
        )
    with pytest.raises(ValueError):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], ["id"], "full")


def test_prefix_aggregates_handle_skewed_positions(shuffling):
    rng = Random(0)
    positions = [-(2**63), *range(-5, 3_000), *range(2**62, 2**62 + 50), 2**63 - 1]
    values = [rng.randint(-9, 9) + i // 100 for i in range(len(positions))]
    pairs = rng.sample(list(zip(positions, values, strict=True)), len(positions))
    df = create_local_df(shuffling, pairs, "at long, value long")

    sum_df = ordered.add_prefix_sum(df, "at", col("value"), "before")
    assert [row[2] for row in sorted(collect_rows(sum_df))] == [
        0,
        *accumulate(values[:-1]),
    ]
    max_df = ordered.add_prefix_max(df, "at", col("value"), "before")
    assert [row[2] for row in sorted(collect_rows(max_df))] == [
        None,
        *accumulate(values[:-1], max),
    ]
    assert get_largest_partition_share(sum_df.where("before > -1000000")) < 0.3
    assert ordered.add_prefix_sum(df.limit(0), "at", col("value"), "before").isEmpty()


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_n_df = ordered.top_n_per_group(df, ["key"], ["id"], 2, "place")
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(top_n_df)
    )
    with pytest.raises(ValueError):
        ordered.top_n_per_group(df, ["key"], ["id"], 10**6, "place")


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    chain = [(node, node - 1) for node in range(300)]
    star = [(1_000, None), *((node, 1_000) for node in range(1_001, 4_000))]
    cycles = [(-10, -10), (-20, -21), (-21, -22), (-22, -20), (-23, -20)]
    roots_df = find_roots(
        create_local_df(spark, chain + star + cycles, "node int, parent int")
    )
    expected = [(node, 0, node) for node, _ in chain]
    assert_same_rows(
        roots_df, expected + [(node, 1_000, int(node > 1_000)) for node, _ in star]
    )


def test_running_aggregates_over_split_group_match_single_window(shuffling):
    value_expr = "if(id % 5 = 0 OR id < 3000, NULL, hash(id) % 1000 + id) AS value"
    df = shuffling.range(20_000).selectExpr(
        "if(id % 2 = 0, 50, id % 100) AS key", "id", value_expr
    )
    aggregates = {
        agg_fn.__name__: (agg_fn, col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    window_df, split_df = (
        ordered.add_running_aggregates(df, ["key"], ["id"], aggregates, s)
        for s in (0, 1)
    )
    assert_same_rows(split_df, window_df)
    assert (
        get_largest_partition_share(split_df.where("sum > 0"))
        < 0.35
        < get_largest_partition_share(window_df.where("sum > 0"))
    )


@pytest.mark.parametrize(
    ("count", "minutes"), [(1_500, 35), (4_000, 12)], ids=["calm", "burst"]
)
def test_error_context_matches_brute_force(spark, count, minutes):
    rng, window = Random(0), timedelta(minutes=10)
    messages = [
        (
            seq,
            rng.choice("aaab"),
            datetime(1969, 12, 31, 23, 55) + offset,
            rng.random() < 0.3,
        )
        for seq in range(count)
        for offset in [timedelta(0, 60 * rng.randrange(minutes), rng.randint(-1, 1))]
    ]

    def compute_expected_context(seq, conversation_id, enqueued_at):
        preceding = [m for m in messages[:seq] if m[1] == conversation_id and not m[3]]
        seqs = [m[0] for m in preceding if enqueued_at - window <= m[2] <= enqueued_at]
        return (
            seq,
            conversation_id,
            len(seqs),
            min(seqs, default=None),
            max(seqs, default=None),
        )

    schema = (
        "seq long, conversation_id string, enqueued_at timestamp_ntz, is_error boolean"
    )
    queue_df = create_local_df(spark, messages, schema)
    context_df = error_context(
        queue_df.where("is_error"), queue_df.where("NOT is_error"), window
    )
    assert_same_rows(
        context_df,
        [compute_expected_context(*message[:3]) for message in messages if message[3]],
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_heavy_senders",
        "conversation_state",
        "device_silences",
        "failure_rates",
        "ignored_payloads",
        "message_outcomes",
        "payload_schema_profile",
        "stale_conversations",
        "top_error_codes",
        "validate_xml",
    ],
)
def test_jobs_parse_bodies_once(spark, sample_root, name):
    assert (
        get_physical_plan(discover_jobs()[name](spark, f"{sample_root}/sf0.001")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "loader", ["SALES", "SALE_LINES", "SESSIONS", "STATUS", "STOCK"]
)
def test_loaders_parse_bodies_once(spark, sample_root, loader):
    queue_df = read_table(spark, f"{sample_root}/sf0.001", "queue_messages")
    loaded_df = run_loader(
        queue_df.withColumn("device_id", lit(1)), getattr(loaders, loader)
    )
    assert get_physical_plan(loaded_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "assign_period",
        "classify_messages",
        "period_bounds",
        "period_lookup",
        "rows_left_behind",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_root, name):
    assert "Exchange" not in get_physical_plan(
        discover_jobs()[name](spark, f"{sample_root}/sf0.001")
    )
