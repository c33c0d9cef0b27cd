"""Estimate member table sizes before creating them, based on monthly row counts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct, try_divide

from tallyard.functions import calendar
from tallyard.functions.values import array_sum, coalesce_zero
from tallyard.operators.periods import period_calendar
from tallyard.session import collect_bounded, create_local_df


def count_rows_by_month(df: DataFrame, date_column: str) -> DataFrame:
    """Return ``row_count`` per month index; null dates are counted under a null ``month``."""
    month = calendar.month_index(date_column).alias("month")
    return df.groupBy(month).agg(count("*").alias("row_count"))


def split_dry_run(
    requests_df: DataFrame, sources: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Return the row count and table share that each member of each requested split would get.

    ``sources`` maps (table name, date column) to a DataFrame; requests for other sources are
    skipped. Each source is scanned once, for its date column only, regardless of the request count.
    """
    join_keys = ["table_name", "date_column"]
    counts_df = reduce(
        DataFrame.unionByName,
        (
            count_rows_by_month(df, column).withColumns(
                {"table_name": lit(table), "date_column": lit(column)}
            )
            for (table, column), df in sources.items()
        ),
    )
    histograms_df = counts_df.groupBy(*join_keys).agg(
        collect_list(struct("month", "row_count")).alias("months"),
        F.sum("row_count").alias("table_rows"),
    )
    sources_df = create_local_df(
        requests_df.sparkSession, sources, "table_name string, date_column string"
    )
    first_month = calendar.month_index("period_start")
    last_month = first_month + col("interval_months") - 1
    period_months = F.filter(
        "months", lambda entry: entry.month.between(first_month, last_month)
    )
    return (
        period_calendar(requests_df.join(sources_df, join_keys, "left_semi"))
        .join(histograms_df, join_keys, "left")
        .withColumn("row_count", array_sum(period_months.row_count))
        .select(
            "split_id",
            "period_start",
            "period_end",
            "row_count",
            coalesce_zero(try_divide("row_count", "table_rows")).alias("table_share"),
        )
    )


def balanced_period_plan(
    df: DataFrame, date_column: str, max_members: int
) -> DataFrame:
    """Return month-aligned member boundaries that minimize the largest member's row count.

    Ties are broken by making each member as long as possible, starting with the earliest.
    """
    if max_members < 1:
        raise ValueError("a plan has at least one member")
    counts = _fetch_monthly_counts(df, date_column)
    start_month = min(counts, default=0)
    sizes = [
        counts.get(month, 0)
        for month in range(start_month, max(counts, default=-1) + 1)
    ]
    capacities = range(max(sizes, default=0), sum(sizes) + 1)
    best_index = bisect_left(
        capacities,
        True,
        key=lambda cap: len(_pack_consecutive_bins(sizes, cap)) <= max_members,
    )

    plan = []
    for period_no, bin_sizes in enumerate(
        _pack_consecutive_bins(sizes, capacities[best_index]), start=1
    ):
        last_day = calendar.month_index_to_date(
            start_month + len(bin_sizes)
        ) - timedelta(days=1)
        plan.append(
            (
                period_no,
                calendar.month_index_to_date(start_month),
                last_day,
                len(bin_sizes),
                sum(bin_sizes),
            )
        )
        start_month += len(bin_sizes)
    return create_local_df(
        df.sparkSession,
        plan,
        "period_no int, period_start date, period_end date, width_months int, row_count bigint",
    )


def forecast_monthly_rows(
    df: DataFrame, date_column: str, first_year: int, last_year: int, months_ahead: int
) -> DataFrame:
    """Forecast monthly row counts after ``last_year``, training on ``first_year`` to ``last_year``.

    Returns ``predicted_rows`` along with ``actual_rows`` to date, which are held out from training,
    and ``baseline_rows``, the monthly mean of the last training year.
    """
    if last_year < first_year:
        raise ValueError("a forecast needs at least one year to learn from")
    train_start = first_year * 12
    train_end = (last_year + 1) * 12
    date_col = col(date_column)
    in_range = (date_col >= date(first_year, 1, 1)) & (
        date_col < calendar.month_index_to_date(train_end + months_ahead)
    )
    counts = _fetch_monthly_counts(df.where(in_range), date_column)
    history = np.array(
        [counts.get(month, 0) for month in range(train_start, train_end)], float
    ).reshape(-1, 12)
    baseline = float(history[-1].sum() / 12)
    return create_local_df(
        df.sparkSession,
        [
            (
                calendar.month_index_to_date(month),
                counts.get(month, 0),
                baseline,
                float(predicted),
            )
            for month, predicted in enumerate(
                _forecast_seasonal_trend(history, months_ahead), train_end
            )
        ],
        "month_start date, actual_rows bigint, baseline_rows double, predicted_rows double",
    )


def _fetch_monthly_counts(df: DataFrame, date_column: str) -> dict[int, int]:
    counts_df = count_rows_by_month(df, date_column).where(col("month").isNotNull())
    return dict(collect_bounded(counts_df, calendar.CALENDAR_MONTHS, "months"))


def _pack_consecutive_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Greedily pack consecutive sizes into bins whose sums do not exceed ``capacity``."""
    bins, remaining = [], -1
    for size in sizes:
        if size > remaining:
            bins.append([])
            remaining = capacity
        bins[-1].append(size)
        remaining -= size
    return bins


def _forecast_seasonal_trend(history: np.ndarray, months_ahead: int) -> np.ndarray:
    """Forecast monthly counts from a history array of shape (years, 12).

    The trend is a linear fit to the yearly means, which cancels out seasonality. Each calendar
    month's seasonal factor is its observed total across all years divided by its trend total.
    """
    num_years = len(history)
    year_midpoints = np.arange(num_years) * 12 + 5.5
    coefficients = np.polyfit(
        year_midpoints, history.mean(axis=1), deg=min(1, num_years - 1)
    )
    trend = np.maximum(
        np.polyval(coefficients, np.arange(history.size + months_ahead)), 0
    )
    expected = trend[: history.size].reshape(-1, 12).sum(axis=0)
    seasonal_factors = np.divide(
        history.sum(axis=0), expected, out=np.ones(12), where=expected > 0
    )
    return trend[history.size :] * np.resize(seasonal_factors, months_ahead)
