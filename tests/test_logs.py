"""Tests for clustering log entries by cause. All log messages are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from tallyard.operators import logs
from tallyard.plans import monitoring
from tests.plain_listener import group_by_key
from tests.support import assert_same_rows, read_records, make_table_df

LOG_MESSAGES_BY_CATEGORY = {
    "lock": [f"waited {n} seconds for a lock held by job {n * 7}" for n in range(20)]
    + ["Lock held by job 4: WAITED too long", "still waiting for lock held by job 9"],
    "loader": [f"no loader is known for payload '{name}'" for name in "abcdef"]
    + ["payload 'x' has no known loader"],
    "gave up": [
        f"gave up after 3 tries: {words}"
        for words in ("kora", "miv dal", "pux rem tol ves")
    ],
    "certificate": ["certificate of job 12 expired"],
    "no words": ["", "404"],
}


def test_clusters_similar_messages_and_flags_new_clusters(spark):
    labeled_texts = [
        (category, text)
        for category, variants in LOG_MESSAGES_BY_CATEGORY.items()
        for text in variants
    ]
    entries = [
        (
            log_id,
            datetime(2016, 7 if category == "certificate" else 1, 1),
            f"m{log_id % 3}",
            text,
        )
        for log_id, (category, text) in enumerate(labeled_texts)
    ]
    log_df = make_table_df(
        spark, "app_log", [*entries, (-1, datetime(2016, 1, 1), None, None)]
    )
    actual = logs.cluster_log_messages(log_df, new_since=date(2016, 6, 1)).collect()

    clusters = group_by_key(actual, lambda entry: entry.cluster_id).values()
    assert sorted(
        [labeled_texts[entry.log_id][0] for entry in cluster] for cluster in clusters
    ) == sorted(
        [category] * len(variants)
        for category, variants in LOG_MESSAGES_BY_CATEGORY.items()
    )
    new_labels = [entry.cluster_label for entry in actual if entry.is_new]
    assert new_labels == ["certificate of job <n> expired"]


def test_each_entry_with_non_null_text_is_in_exactly_one_cluster(spark, data_dir):
    actual = monitoring.cluster_log_messages(spark, data_dir).collect()
    entries = [
        row for row in read_records(data_dir, "app_log") if row["log_text"] is not None
    ]
    assert_same_rows(
        [[row.log_id] for row in actual], [[entry["log_id"]] for entry in entries]
    )
    clusters = group_by_key(actual, lambda row: row.cluster_id)
    assert 1 < len(clusters) <= 20
    for cluster_id, rows in clusters.items():
        assert cluster_id == min(row.log_id for row in rows)
        assert {row.cluster_size for row in rows} == {len(rows)}
