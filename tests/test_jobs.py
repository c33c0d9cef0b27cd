"""Compare jobs that have exact results with their SQL or Python reference, on full tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard.plans import discover_jobs, list_jobs_with_sql, get_reference_sql
from tests import plain_listener
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_PYTHON_REFERENCE = [name for name in JOBS if hasattr(plain_listener, name)]

# Each job's free-text column, with a predicate for the rows where it must be non-empty.
FREE_TEXT_COLUMNS = {
    "validate_xml": ("problem", lambda row: not row["well_formed"]),
    "error_replies": ("description", lambda row: True),
}

# These have no unique correct result or are verified by search; other test modules cover them.
JOBS_TESTED_ELSEWHERE = {
    "append_and_compact",
    "approx_heavy_senders",
    "approx_key_screen",
    "approx_period_distincts",
    "approx_upload_lag",
    "balanced_period_plan",
    "cluster_log_messages",
    "forecast_period_rows",
    "predict_conversation_failure",
    "sample_dead_letters",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected job. Jobs run concurrently, which they must support."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda n=name: JOBS[n](spark, data_dir).toArrow())
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def arrow_to_rows(table):
    return [row.values() for row in table.to_pylist()]


def test_every_job_has_test_coverage():
    assert set(JOBS) == {
        *list_jobs_with_sql(),
        *JOBS_WITH_PYTHON_REFERENCE,
        *JOBS_TESTED_ELSEWHERE,
    }


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_sql_reference(results, data_dir, name):
    actual = results[name].result()
    expected = run_sql(data_dir, get_reference_sql(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))


@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(results, data_dir, name):
    actual = results[name].result()
    if name in FREE_TEXT_COLUMNS:
        column, is_required = FREE_TEXT_COLUMNS[name]
        for row in actual.to_pylist():
            assert row[column] if is_required(row) else row[column] is None
        actual = actual.drop_columns(column)
    assert_same_rows(arrow_to_rows(actual), getattr(plain_listener, name)(data_dir))
