"""Map rows and split requests to calendar periods. None of these operators triggers a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    sequence,
    when,
)

from tallyard.functions import calendar
from tallyard.functions.calendar import Member
from tallyard.functions.quoting import identifier
from tallyard.sources.registry import MAX_MEMBERS


@dataclass(frozen=True)
class SplitSpec:
    """Consecutive periods of ``months`` whole months, starting on the first of ``start``'s month.

    Every period that starts before ``end`` is included, and the last one is never truncated.
    """

    months: int
    start: date | datetime
    end: date | datetime

    def __post_init__(self) -> None:
        if None in (self.months, self.start, self.end):
            raise ValueError("a split needs a width, a start and an end")
        validate_period_width(self.months)
        if self.period_count < 1:
            raise ValueError(f"no period starts between {self.start} and {self.end}")
        if self.period_count > MAX_MEMBERS:
            raise ValueError(f"a split makes at most {MAX_MEMBERS} periods")

    @property
    def first_month(self) -> int:
        """The month index at which the first period starts."""
        return calendar.date_to_month_index(self.start)

    @property
    def period_count(self) -> int:
        """The number of periods."""
        end = (
            self.end
            if isinstance(self.end, datetime)
            else datetime.combine(self.end, time())
        )
        last_month = calendar.date_to_month_index(end - timedelta.resolution)
        return (last_month - self.first_month) // self.months + 1

    @property
    def covered_from(self) -> date:
        """The start date of the covered range (inclusive)."""
        return calendar.month_index_to_date(self.first_month)

    @property
    def covered_until(self) -> date:
        """The end date of the covered range (exclusive)."""
        return calendar.month_index_to_date(
            self.first_month + self.period_count * self.months
        )

    @property
    def last_date(self) -> date:
        """The last date of the covered range (inclusive)."""
        return self.covered_until - timedelta(days=1)

    def members(self, table_name: str) -> list[Member]:
        """Return one member of the given table for each period."""
        start_months = (
            self.first_month + index * self.months for index in range(self.period_count)
        )
        return [
            Member.of(table_name, start_month, self.months)
            for start_month in start_months
        ]

    def covers(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` falls within the covered range."""
        return (timestamp >= lit(self.covered_from)) & (
            timestamp < lit(self.covered_until)
        )


def validate_period_width(months: int) -> None:
    """Raise ``ValueError`` if the period width is less than one month."""
    if months < 1:
        raise ValueError(f"a period is at least 1 month wide, not {months}")


def period_bounds(
    df: DataFrame, months: str | int, year: str | int, period_number: str | int
) -> DataFrame:
    """Add the ``start_date`` and ``end_date`` of the given period of a year.

    Each argument is a column name or a constant. Out-of-range period numbers roll over into other
    years. Null arguments, a width below 1 and dates outside the years 1753 to 9999 yield nulls.
    """
    start_sql, end_sql = calendar.year_part_bounds_sql(
        *map(_to_sql_operand, (months, year, period_number))
    )
    return df.withColumns({"start_date": expr(start_sql), "end_date": expr(end_sql)})


def period_lookup(
    df: DataFrame, date_column: str, months: str | int, midnight_end: bool = False
) -> DataFrame:
    """Add the ``start_date`` and ``end_date`` of the January-aligned period containing each row.

    Both are null for null timestamps and for the remaining months of the year when the width does
    not divide 12. A period includes its entire last day unless ``midnight_end`` is set, in which
    case it ends at 00:00:00 on that day.
    """
    if isinstance(months, int):
        validate_period_width(months)
    bounds_sql = calendar.year_part_lookup_sql(
        _to_sql_operand(months), identifier(date_column)
    )
    start, end = map(expr, bounds_sql)
    if midnight_end:
        in_period = is_at_or_before_midnight(col(date_column), end)
        start = when(in_period, start)
        end = when(in_period, end)
    return df.withColumns({"start_date": start, "end_date": end})


def is_at_or_before_midnight(timestamp: Column, day: Column) -> Column:
    """Return whether ``timestamp`` is at or before 00:00:00 on ``day``; false if either is null."""
    return coalesce(timestamp <= day, lit(False))


def period_calendar(requests_df: DataFrame) -> DataFrame:
    """Explode each split request into one row per period, with its bounds and name.

    Requests have ``table_name``, ``interval_months``, ``split_start`` and ``split_end``, interpreted
    as in :class:`SplitSpec`. Requests with null fields, a width below 1 or an empty range produce
    no rows.
    """
    first_month, last_month = _start_month_bounds()
    width = col("interval_months").cast("long")
    is_valid = (
        col("table_name").isNotNull() & (width >= 1) & (first_month <= last_month)
    )
    return (
        requests_df.withColumn(
            "_first", explode(when(is_valid, sequence(first_month, last_month, width)))
        )
        .withColumns(calendar.period_columns(col("table_name"), col("_first"), width))
        .drop("_first")
    )


def find_invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the invalid split requests, with the first failed check in ``reason``."""
    first_month, last_month = _start_month_bounds()
    required_columns = (
        "table_name",
        "date_column",
        "interval_months",
        "split_start",
        "split_end",
    )
    reason = (
        when(greatest(*map(isnull, required_columns)), "missing_argument")
        .when(col("interval_months") < 1, "bad_width")
        .when(first_month > last_month, "empty_range")
    )
    return requests_df.withColumn("reason", reason).where(col("reason").isNotNull())


def assign_period(
    df: DataFrame, table_name: str, date_column: str, spec: SplitSpec
) -> DataFrame:
    """Filter to rows within the split's range and add each row's period bounds and member name."""
    month = calendar.month_index(date_column)
    start = calendar.month_start(
        calendar.period_first_month(month, spec.months, spec.first_month)
    )
    end = add_months("period_start", spec.months)
    return (
        df.where(spec.covers(col(date_column)))
        .withColumn("period_start", start)
        .withColumns({"period_end": date_sub(end, 1), "period_end_excl": end})
        .withColumn(
            "member_name", calendar.home_member(date_column, spec.members(table_name))
        )
    )


def rows_left_behind(df: DataFrame, date_column: str, spec: SplitSpec) -> DataFrame:
    """Return rows a split excludes and keeps only in the backup; ``reason`` is null_ts, before or after."""
    timestamp = col(date_column)
    reason = (
        when(timestamp.isNull(), "null_ts")
        .when(timestamp < lit(spec.covered_from), "before")
        .otherwise("after")
    )
    return df.where(timestamp.isNull() | ~spec.covers(timestamp)).withColumn(
        "reason", reason
    )


def _to_sql_operand(value: str | int) -> str:
    return identifier(value) if isinstance(value, str) else f"({int(value)})"


def _start_month_bounds() -> tuple[Column, Column]:
    """Return the first and last month index in which a request's periods can start."""
    end = col("split_end")
    on_month_start = (end == calendar.floor_to_month(end)).cast("int")
    return (
        calendar.month_index("split_start"),
        calendar.month_index(end) - on_month_start,
    )
