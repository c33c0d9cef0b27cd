"""Validate sketches, samples, partition plans and models against exact or held-out results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import desc, expr

from tallyard.functions.calendar import month_index_to_date
from tallyard.functions.times import SECOND
from tallyard.operators import conversations, planning, risk, sketches
from tallyard.plans import calendars, monitoring, sales_reports
from tallyard.session import create_local_df
from tests import plain_listener
from tests.plain_listener import read_records_by_key, group_by_key, month
from tests.support import assert_same_rows, read_records, collect_rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = collect_rows(sales_reports.approx_period_distincts(spark, data_dir))
    estimates = {row[:2]: row[2:] for row in actual}
    receipts = read_records(data_dir, "stored_receipts")

    def get_period_key(pair):
        width, sold_at = pair[0], pair[1]["sold_at"]
        return width, date(sold_at.year, (sold_at.month - 1) // width * width + 1, 1)

    by_period = group_by_key(
        [(width, receipt) for width in (1, 3, 6, 12) for receipt in receipts],
        get_period_key,
    )
    assert estimates.keys() == by_period.keys()
    for key, (row_count, *distinct_counts) in estimates.items():
        assert row_count == len(by_period[key])
        for estimate, column in zip(
            distinct_counts, ("device_id", "session_id"), strict=True
        ):
            exact_count = len(
                {receipt[column] for _, receipt in by_period[key]} - {None}
            )
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_merges_large_monthly_sketches_with_overlapping_keys(spark):
    df = spark.range(600_000).selectExpr(
        "make_date(2016, 1 + id % 3, 1) AS day",
        "id % 200003 AS device",
        "BIGINT(NULL) AS nobody",
    )
    monthly_df = sketches.monthly_sketches(
        df, "day", devices="device", nobodies="nobody"
    )
    yearly_row = sketches.estimate_period_distinct_counts(monthly_df, [12]).first()
    assert (yearly_row.devices, yearly_row.nobodies) == (
        pytest.approx(200_003, rel=0.03),
        0,
    )


def test_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    uploads = [
        row
        for row in read_records_by_key(data_dir, "receipt_uploads").values()
        if row["sold_at"]
    ]
    by_month = group_by_key(uploads, lambda upload: month(upload["received_at"]))
    actual = collect_rows(sales_reports.approx_upload_lag(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(m, pct) for m in by_month for pct in (50, 90, 99)],
    )
    for month_start, pct, count, lag in actual:
        lags = sorted(
            (u["received_at"] - u["sold_at"]) // SECOND for u in by_month[month_start]
        )
        assert count == len(lags) and lag in lags
        assert bisect_left(lags, lag) <= (pct / 100 + 0.005) * count
        assert bisect_right(lags, lag) >= (pct / 100 - 0.005) * count


def assert_heavy_senders(actual, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {
        device for device, count in exact_counts.items() if count >= 0.004 * total
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for device, estimate, reported_total in actual:
        assert exact_counts[device] >= 0.003 * total
        assert abs(estimate - exact_counts[device]) <= 0.001 * total
        assert reported_total == total


def test_heavy_senders(spark, data_dir):
    messages = plain_listener.get_data_messages(data_dir)
    exact_counts = Counter(m.device_id for m in messages if m.id_status == "ok")
    assert_heavy_senders(
        collect_rows(monitoring.approx_heavy_senders(spark, data_dir)), exact_counts
    )


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    device_expr = (
        "INT(CASE WHEN id % 1000 < 4 THEN -1 WHEN id % 1003 < 3 THEN -2 ELSE id END)"
    )
    messages_df = spark.range(500_000).select(expr(device_expr).alias("device_id"))
    exact_counts = Counter(messages_df.toArrow()["device_id"].to_pylist())
    assert_heavy_senders(
        collect_rows(sketches.find_heavy_hitters(messages_df, 0.004, 0.001)),
        exact_counts,
    )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_keys = {
        (r["receipt_id"], r["sold_at"])
        for r in read_records(data_dir, "stored_receipts")
    }
    records = read_records(data_dir, "receipt_uploads")
    uploads = {(row["upload_no"], row["receipt_id"], row["sold_at"]) for row in records}
    actual = collect_rows(sales_reports.approx_key_screen(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], [row for row in uploads if None not in row]
    )
    keys = {row[1:3] for row in actual}
    positive_keys = {row[1:3] for row in actual if row[3]}
    assert all(row[3] is (row[1:3] in positive_keys) for row in actual)
    assert keys & stored_keys <= positive_keys
    assert len(positive_keys - stored_keys) <= 0.02 * len(keys - stored_keys) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    bloom_filter = sketches.StoredBloomFilter(spark, str(tmp_path), ["id"])
    bloom_filter.build(spark.range(200_000))
    positives_df = bloom_filter.screen(spark.range(400_000), ["id"]).where(
        "maybe_stored"
    )
    assert positives_df.where("id < 200000").count() == 200_000
    assert positives_df.where("id >= 200000").count() < 0.01 * 200_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 4 * 200_000
    )
    with pytest.raises(TypeError):
        bloom_filter.screen(spark.range(1).selectExpr("INT(id) AS id"), ["id"])


def test_stratified_sample_has_up_to_twenty_rows_per_reason(spark, data_dir):
    dead_letters = {
        (row[0], row[1], row[4]) for row in plain_listener.quarantine(data_dir)
    }
    stratum_sizes = Counter(reason for _, _, reason in dead_letters)
    sample = collect_rows(monitoring.sample_dead_letters(spark, data_dir))
    assert Counter(row[2] for row in set(sample)) == {
        r: min(20, n) for r, n in stratum_sizes.items()
    }
    for *dead_letter, size, weight in sample:
        assert tuple(dead_letter) in dead_letters
        assert (size, weight) == (stratum_sizes[dead_letter[2]], size / min(20, size))


def test_sample_is_uniform_and_independent_of_row_order(spark):
    dead_letters_df = spark.range(100_000).selectExpr(
        "id AS seq", "id div 200 AS reason"
    )
    sample = collect_rows(conversations.sample_dead_letters(dead_letters_df, 20), "seq")
    shuffled_df = dead_letters_df.repartition(5).sortWithinPartitions(desc("seq"))
    assert_same_rows(
        conversations.sample_dead_letters(shuffled_df, 20).select("seq"), sample
    )
    decile_counts = Counter(seq % 200 // 20 for (seq,) in sample)
    assert all(880 < decile_counts[decile] < 1120 for decile in range(10))


@pytest.mark.parametrize("seed", range(8))
def test_balanced_plan_matches_brute_force_optimum(spark, seed):
    rng = Random(seed)
    monthly_counts = [1, *rng.choices([0, 0, 1, 2, 9], k=8), 3]
    max_periods = rng.randint(1, 5)
    days = [
        (month_index_to_date(24_170 + n),)
        for n, size in enumerate(monthly_counts)
        for _ in range(size)
    ]
    plan_df = planning.balanced_period_plan(
        create_local_df(spark, [*days, (None,)], "d date"), "d", max_periods
    )
    candidate_plans = [
        [
            (end - start, sum(monthly_counts[start:end]))
            for start, end in pairwise([0, *split_points, len(monthly_counts)])
        ]
        for num_splits in range(max_periods)
        for split_points in combinations(range(1, len(monthly_counts)), num_splits)
    ]
    optimal_plan = max(
        candidate_plans,
        key=lambda plan: (-max(row_count for _, row_count in plan), plan),
    )
    assert collect_rows(plan_df, "width_months", "row_count") == optimal_plan


def test_balanced_plan_covers_every_receipt(spark, data_dir):
    days = [
        receipt["sold_at"].date()
        for receipt in read_records(data_dir, "stored_receipts")
    ]
    plan = calendars.balanced_period_plan(spark, data_dir).collect()
    assert len(plan) <= 8 and sum(period.row_count for period in plan) == len(days)
    assert all(
        a.period_end + timedelta(days=1) == b.period_start for a, b in pairwise(plan)
    )
    for period in plan:
        assert period.row_count == sum(
            period.period_start <= day <= period.period_end for day in days
        )


def test_forecast_beats_baseline_on_held_out_months(spark, sample_root):
    forecast = calendars.forecast_period_rows(spark, f"{sample_root}/sf0.1").collect()
    assert [row.month_start for row in forecast] == [
        date(2016, n, 1) for n in range(1, 7)
    ]
    total_abs_error = sum(abs(row.predicted_rows - row.actual_rows) for row in forecast)
    assert total_abs_error <= 0.5 * sum(
        abs(row.baseline_rows - row.actual_rows) for row in forecast
    )


@pytest.mark.parametrize("past", [[], [date(2014, 1, 1)] * 50, [date(2015, 3, 9)] * 12])
def test_forecast_has_no_data_leakage_and_is_non_negative(spark, past):
    def run_forecast(days):
        df = create_local_df(spark, zip(days), "day date")
        return planning.forecast_monthly_rows(df, "day", 2014, 2015, 6).collect()

    without_future = run_forecast(past)
    with_future = run_forecast([*past, date(2016, 1, 1), None])
    assert [row[2:] for row in without_future] == [row[2:] for row in with_future]
    assert with_future[0].actual_rows == 1
    assert all(0 <= row.predicted_rows < 100 for row in without_future)


def area_under_curve(scores_and_labels):
    negative_scores = sorted(score for score, failed in scores_and_labels if not failed)
    doubled_ranks = (
        bisect_left(negative_scores, s) + bisect_right(negative_scores, s)
        for s, failed in scores_and_labels
        if failed
    )
    return mean(doubled_ranks) / 2 / len(negative_scores)


def test_risk_model_beats_firmware_baseline_auc_on_held_out_data(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    predictions = collect_rows(monitoring.predict_conversation_failure(spark, data_dir))
    failed_handles = {
        row[0]
        for row in plain_listener.conversation_state(data_dir)
        if row[1] == "errored"
    }
    devices = read_records_by_key(data_dir, "devices")
    endpoints = read_records_by_key(data_dir, "dialog_endpoints")
    train_handles = {
        handle
        for handle, e in endpoints.items()
        if e["opened_at"] < datetime(2016, 6, 1)
    }
    labels = [
        (handle, handle in failed_handles)
        for handle in endpoints.keys() - train_handles
    ]
    assert_same_rows([row[:2] for row in predictions], labels)

    def get_firmware(handle):
        return devices.get(endpoints[handle]["peer_id"], {}).get("firmware")

    failure_rates = {
        key: mean(h in failed_handles for h in handles)
        for key, handles in group_by_key(train_handles, get_firmware).items()
    }
    baseline_auc = area_under_curve(
        [(failure_rates.get(get_firmware(h), 0), label) for h, label, _ in predictions]
    )
    assert (
        area_under_curve([(score, label) for _, label, score in predictions])
        > baseline_auc
    )


@pytest.mark.parametrize(
    "history", [[], [("1.0", "wifi", False)], [("1.0", "wifi", True)] * 3]
)
def test_risk_scores_are_valid_and_deterministic_with_minimal_training_data(
    spark, tmp_path, history
):
    schema = "firmware string, link_kind string, failed boolean"
    test_df = create_local_df(
        spark, [("1.0", "wifi", False), ("unseen", "(none)", True)], schema
    )
    scores = []
    for model_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        risk.train_risk_model(create_local_df(spark, history, schema), model_path)
        scores.append(
            [row.risk for row in risk.score_risk(test_df, model_path).collect()]
        )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores[0])
