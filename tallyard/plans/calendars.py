"""Read-only jobs that compute period boundaries and estimate partition sizes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyard.functions.calendar import register_sql_functions
from tallyard.operators import periods, planning, rollover
from tallyard.operators.periods import SplitSpec
from tallyard.plans._setting import RECEIPTS_TABLE, TODAY
from tallyard.sources.tables import read_table

LOOKUP_WIDTHS = [1, 3, 5, 6, 12]

# Supported (table, partition column) pairs for split requests.
SPLIT_SOURCE_COLUMNS = (
    ("device_sessions", "created_on"),
    ("device_sessions", "closed_on"),
    ("stored_receipts", "sold_at"),
    ("queue_messages", "enqueued_at"),
    ("app_log", "logged_at"),
)

PERIOD_COLUMNS = ("period_start", "period_end", "period_end_excl", "member_name")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end date of the period for each statement request.

    Also registers the SQL function ``period_bounds(width, year, part)`` in the Spark session.
    """
    register_sql_functions(spark)
    requests = read_table(spark, data_dir, "period_requests")
    bounds = periods.period_bounds(
        requests, "interval_months", "report_year", "year_part"
    )
    return bounds.select("request_id", "start_date", "end_date")


def period_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device session's January-aligned period for five interval lengths.

    ``midnight_match`` indicates whether the session also matches under the strict rule that
    ends a period at 00:00:00 on its last day. Also registers the SQL function
    ``period_lookup(width, time)`` in the Spark session.
    """
    register_sql_functions(spark)
    sessions = read_table(spark, data_dir, "device_sessions")
    session_intervals = sessions.withColumn(
        "interval_months", explode(lit(LOOKUP_WIDTHS))
    )
    return periods.period_lookup(
        session_intervals, "created_on", "interval_months"
    ).select(
        "session_id",
        "interval_months",
        "start_date",
        "end_date",
        periods.is_at_or_before_midnight(col("created_on"), col("end_date")).alias(
            "midnight_match"
        ),
    )


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods and partition names that each split request would create."""
    requests = read_table(spark, data_dir, "split_requests")
    return periods.period_calendar(requests).select("split_id", *PERIOD_COLUMNS)


def assign_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's target partition, using five-month periods starting in April 2014."""
    spec = SplitSpec(5, date(2014, 4, 22), date(2016, 5, 12))
    sessions = read_table(spark, data_dir, "device_sessions")
    return periods.assign_period(
        sessions, "device_sessions", "created_on", spec
    ).select("session_id", "created_on", "period_start", "period_end", "member_name")


def due_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views whose last partition has ended or will end within the lead time."""
    due_df = rollover.due_views(read_table(spark, data_dir, "view_control"), TODAY)
    return due_df.select("view_id", "view_name", "last_date", "days_left")


def next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next period for each view due for rollover, using its registered interval."""
    due_df = rollover.due_views(read_table(spark, data_dir, "view_control"), TODAY)
    return rollover.next_period(due_df).select(
        "view_id", "width_months", *PERIOD_COLUMNS
    )


def split_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each planned split would distribute rows across its partitions."""
    sources = {
        pair: read_table(spark, data_dir, pair[0]) for pair in SPLIT_SOURCE_COLUMNS
    }
    return planning.split_dry_run(
        read_table(spark, data_dir, "split_requests"), sources
    )


def balanced_period_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-aligned bounds for up to eight receipt partitions, minimizing size skew."""
    return planning.balanced_period_plan(
        read_table(spark, data_dir, RECEIPTS_TABLE), "sold_at", 8
    )


def forecast_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly receipt counts for the first half of 2016 from 2014 and 2015 data."""
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    return planning.forecast_monthly_rows(
        receipts, "sold_at", 2014, 2015, months_ahead=6
    )
