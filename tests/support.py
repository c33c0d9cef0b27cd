"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyard.session import create_local_df
from tallyard.sources.tables import SCHEMAS, table_path

DATA = "DeviceMessage"
ERROR = "Broker/Error"
END = "Broker/EndDialog"


class Stop(BaseException):
    """Simulates a killed process by bypassing any ``except Exception`` cleanup."""


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, optionally selecting columns first."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows: {str(extra[:3])[:900]}\n"
        f"{len(missing)} missing rows: {str(missing[:3])[:900]}"
    )


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir: str, query: str):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def make_table_df(spark, table: str, rows) -> DataFrame:
    """Create a DataFrame using the schema of the named input table."""
    return create_local_df(spark, rows, SCHEMAS[table])


def make_queue_df(spark, *messages: tuple[str, str, str | None]) -> DataFrame:
    """Build a queue of (conversation, type, body) messages, numbered from 1 and a minute apart."""
    start = datetime(2016, 1, 1)
    rows = [
        (seq, start + timedelta(minutes=seq), *fields)
        for seq, fields in enumerate(messages, 1)
    ]
    return make_table_df(spark, "queue_messages", rows)


def make_message_body(payload: str, device_id: object = 7) -> str:
    """Wrap a payload in the XML envelope of a data message."""
    return f"<Data><Params><DeviceID>{device_id}</DeviceID></Params>{payload}</Data>"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def fail_on_nth_call(
    monkeypatch, target, method_name: str, error: BaseException, call: int = 1
) -> None:
    """Patch a method to raise on its nth call and delegate to the original otherwise."""
    original = getattr(target, method_name)
    call_counts = Counter()

    def wrapper(*args, **kwargs):
        call_counts[method_name] += 1
        if call_counts[method_name] == call:
            raise error
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def _to_multiset(rows) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.12g}"
    return tuple(value) if isinstance(value, list) else value
