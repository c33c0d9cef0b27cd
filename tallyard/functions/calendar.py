"""Calendar arithmetic in whole months.

A month is identified by its index, ``year * 12 + month - 1``, so mapping a timestamp to its period
takes a division rather than a search or a join.

Two period schemes are supported. *Anchored* periods are counted from the first month of a split
and may cross a year boundary. *Year parts* restart every January; they are defined as SQL strings
so that the DataFrame operators and the SQL table functions share one definition.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    get,
    last_day,
    lit,
    lpad,
    make_date,
    pmod,
    to_date,
    trunc,
    when,
)

from tallyard.functions.values import constant_array

# Supported year range for a requested year part.
MIN_YEAR = 1753
MAX_YEAR = 9999

# Upper bound on the number of distinct months in a date column.
CALENDAR_MONTHS = 12 * MAX_YEAR


class Member(NamedTuple):
    """One period of a partitioned table, covering ``range_start <= time < range_end``."""

    member_name: str
    range_start: date
    range_end: date

    @classmethod
    def of(cls, table_name: str, first_month: int, months: int) -> Member:
        """Create the member of a table that spans ``months`` months from index ``first_month``."""
        start = month_index_to_date(first_month)
        last_month_start = month_index_to_date(first_month + months - 1)
        name = f"{table_name}_{start.year:04d}_{start.month:02d}_{last_month_start.month:02d}"
        return cls(name, start, month_index_to_date(first_month + months))

    def overlaps(self, other: Member) -> bool:
        """Return whether the two members' date ranges overlap."""
        return self.range_start < other.range_end and other.range_start < self.range_end


def last_covered_day(members: Sequence[Member]) -> date:
    """Return the latest date covered by any of the members."""
    return max(member.range_end for member in members) - timedelta(days=1)


def date_to_month_index(day: date) -> int:
    """Return the month index of a Python date."""
    return day.year * 12 + day.month - 1


def month_index_to_date(month: int) -> date:
    """Return the first day of the month with the given index, as a Python date."""
    return date(month // 12, month % 12 + 1, 1)


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    month_end = month_index_to_date(date_to_month_index(day) - months + 1) - timedelta(
        days=1
    )
    return month_end.replace(day=min(day.day, month_end.day))


def month_index(time_col: Column | str) -> Column:
    """Return the month index of a date or timestamp column."""
    return F.year(time_col).cast("long") * 12 + F.month(time_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given index, or null outside years 1 to 9999."""
    in_range = index.between(12, MAX_YEAR * 12 + 11)
    return when(in_range, make_date(floor(index / 12), index % 12 + 1, lit(1)))


def floor_to_month(time_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time_col), "month")


def period_first_month(
    month: Column, months: Column | int, anchor: Column | int = 0
) -> Column:
    """Return the first month of the period containing ``month``; the default anchor is a January."""
    return month - pmod(month - anchor, months)


def period_columns(
    table_name: Column, first_month: Column, months: Column
) -> dict[str, Column]:
    """Return columns for an anchored period's bounds and its member name, ``TABLE_yyyy_MM_MM``."""
    last_month = first_month + months - 1
    year = lpad(floor(first_month / 12).cast("string"), 4, "0")
    month_labels = (
        lpad((month % 12 + 1).cast("string"), 2, "0")
        for month in (first_month, last_month)
    )
    return {
        "period_start": month_start(first_month),
        "period_end": last_day(month_start(last_month)),
        "period_end_excl": month_start(last_month + 1),
        "member_name": concat_ws("_", table_name, year, *month_labels),
    }


def home_member(date_column: str, members: Sequence[Member]) -> Column:
    """Return the name of the member whose range contains ``date_column``, or null if none does.

    If several match, the smallest name is used. Member boundaries divide the timeline into buckets,
    and each row looks up its bucket by month in a constant array. This avoids a join or a search
    for any number of members, even with gaps and overlaps.
    """
    boundaries = sorted(
        {day for member in members for day in (member.range_start, member.range_end)}
    )
    if not boundaries:
        return lit(None).cast("string")
    member_by_bucket = [None] * (len(boundaries) + 1)
    for name, start, end in sorted(members, reverse=True):
        for bucket in range(bisect(boundaries, start), bisect(boundaries, end)):
            member_by_bucket[bucket] = name

    time_col = col(date_column)
    months = range(
        date_to_month_index(boundaries[0]), date_to_month_index(boundaries[-1]) + 1
    )
    bucket_by_month = constant_array(
        (bisect(boundaries, month_index_to_date(month)) for month in months), "int"
    )
    bucket = month_start_bucket = get(
        bucket_by_month, (month_index(time_col) - months.start).cast("int")
    )
    # Each mid-month boundary shifts that month's rows on or after it into the next bucket.
    mid_month_counts = Counter(
        date_to_month_index(boundary) for boundary in boundaries if boundary.day > 1
    )
    for offset in range(max(mid_month_counts.values(), default=0)):
        boundary = get(constant_array(boundaries, "date"), month_start_bucket + offset)
        bucket = bucket + when(time_col >= boundary, 1).otherwise(0)
    return get(constant_array(member_by_bucket, "string"), bucket)


def year_part_bounds_sql(months: str, year: str, part: str) -> tuple[str, str]:
    """Return SQL for the first and last day of a numbered year part; null for invalid arguments."""
    offset = f"try_multiply(try_subtract(BIGINT({part}), 1), {months})"
    args_valid = f"{year} BETWEEN {MIN_YEAR} AND {MAX_YEAR} AND {months} BETWEEN 1 AND {CALENDAR_MONTHS}"
    in_range = (
        f"{offset} BETWEEN ({MIN_YEAR} - {year}) * 12"
        f" AND ({MAX_YEAR} + 1 - {year}) * 12 - {months}"
    )

    def with_range_check(date_expr: str) -> str:
        return (
            f"CASE WHEN {args_valid} THEN CASE WHEN {in_range} THEN {date_expr} END END"
        )

    year_start = f"make_date({year}, 1, 1)"
    return (
        with_range_check(f"add_months({year_start}, {offset})"),
        with_range_check(
            f"last_day(add_months({year_start}, {offset} + {months} - 1))"
        ),
    )


def year_part_lookup_sql(months: str, time_expr: str) -> tuple[str, str]:
    """Return SQL for the first and last day of a timestamp's year part; null in an incomplete part."""
    part_index = f"((month({time_expr}) - 1) div {months})"

    def with_range_check(date_expr: str) -> str:
        return (
            f"CASE WHEN {months} < 1 THEN raise_error('a period is at least 1 month wide')"
            f" WHEN {part_index} < 12 div {months} THEN {date_expr} END"
        )

    return (
        with_range_check(
            f"make_date(year({time_expr}), {part_index} * {months} + 1, 1)"
        ),
        with_range_check(
            f"last_day(make_date(year({time_expr}), ({part_index} + 1) * {months}, 1))"
        ),
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``period_bounds`` and ``period_lookup`` as SQL table functions.

    Each returns one row of ``(start_date, end_date)``. With ``LATERAL``, Spark inlines them as
    plain expressions, for example ``FROM sessions, LATERAL period_lookup(3, created_on)``.
    """
    functions = {
        "period_bounds(width INT, year_no INT, part_no INT)": year_part_bounds_sql(
            "width", "year_no", "part_no"
        ),
        "period_lookup(width INT, moment TIMESTAMP_NTZ)": year_part_lookup_sql(
            "width", "moment"
        ),
    }
    for signature, (start_sql, end_sql) in functions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature}"
            f" RETURNS TABLE (start_date DATE, end_date DATE) RETURN SELECT {start_sql}, {end_sql}"
        )
