"""Tests for calendar arithmetic: periods within a year, anchored periods and rollover."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, lit

from tallyard.functions import times
from tallyard.functions.calendar import Member, home_member, register_sql_functions
from tallyard.operators import periods, rollover
from tallyard.operators.periods import SplitSpec
from tallyard.session import create_local_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    make_table_df,
)

spark_hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)
timestamps = st.datetimes(datetime(2010, 1, 1), datetime(2016, 1, 1))
month_starts = timestamps.map(lambda ts: datetime(ts.year, ts.month, 1))

PERIOD_BOUNDS_CASES = [
    (1, 2016, 2, date(2016, 2, 1), date(2016, 2, 29)),
    (3, 2014, 2, date(2014, 4, 1), date(2014, 6, 30)),
    (12, 2015, 1, date(2015, 1, 1), date(2015, 12, 31)),
    (5, 2014, 3, date(2014, 11, 1), date(2015, 3, 31)),
    (3, 2014, 5, date(2015, 1, 1), date(2015, 3, 31)),
    (3, 2014, 0, date(2013, 10, 1), date(2013, 12, 31)),
    (1, 1753, 1, date(1753, 1, 1), date(1753, 1, 31)),
    (6, 9999, 2, date(9999, 7, 1), date(9999, 12, 31)),
    (1, 1753, 0, None, None),
    (7, 9999, 2, None, None),
    (12, 1752, 2, None, None),
    (0, 2014, 1, None, None),
    (None, 2014, 1, None, None),
    (2**31 - 1, 2014, 2**31 - 1, None, None),
    (12, 2**31 - 1, -(2**31), None, None),
]

SECOND_QUARTER = (date(2014, 4, 1), date(2014, 6, 30))
NO_PERIOD = (None, None)
JUNE_TO_OCTOBER = (date(2014, 6, 1), date(2014, 10, 31))


def test_period_bounds(spark):
    input_df = create_local_df(
        spark, [case[:3] for case in PERIOD_BOUNDS_CASES], "n int, y int, part int"
    )
    assert_same_rows(
        periods.period_bounds(input_df, "n", "y", "part"), PERIOD_BOUNDS_CASES
    )


def test_period_bounds_accepts_literals(spark):
    assert collect_rows(periods.period_bounds(spark.range(1), 3, 2014, 2)) == [
        (0, *SECOND_QUARTER)
    ]
    assert collect_rows(periods.period_bounds(spark.range(1), 3, 2**31 - 1, -1)) == [
        (0, *NO_PERIOD)
    ]


@pytest.mark.parametrize(
    ("months", "moment", "whole_day", "midnight_end"),
    [
        (3, datetime(2014, 6, 30), SECOND_QUARTER, SECOND_QUARTER),
        (3, datetime(2014, 6, 30, 0, 0, 1), SECOND_QUARTER, NO_PERIOD),
        (5, datetime(2014, 10, 31), JUNE_TO_OCTOBER, JUNE_TO_OCTOBER),
        (5, datetime(2014, 11, 15), NO_PERIOD, NO_PERIOD),
        (13, datetime(2014, 5, 12), NO_PERIOD, NO_PERIOD),
        (3, None, NO_PERIOD, NO_PERIOD),
    ],
)
def test_period_lookup(spark, months, moment, whole_day, midnight_end):
    df = create_local_df(spark, [(moment,)], "at timestamp_ntz")
    assert collect_rows(periods.period_lookup(df, "at", months)) == [
        (moment, *whole_day)
    ]
    assert collect_rows(periods.period_lookup(df, "at", months, True)) == [
        (moment, *midnight_end)
    ]


def test_period_lookup_rejects_width_below_one(spark):
    df = create_local_df(
        spark, [(datetime(2014, 1, 1), 0)], "at timestamp_ntz, width int"
    )
    with pytest.raises(ValueError, match="at least 1 month"):
        periods.period_lookup(df, "at", 0)
    with pytest.raises(PySparkException, match="at least 1 month"):
        periods.period_lookup(df, "at", "width").collect()


def test_sql_functions_match_dataframe_api_without_join(spark):
    register_sql_functions(spark)
    input_df = create_local_df(
        spark, [case[:3] for case in PERIOD_BOUNDS_CASES], "n int, y int, part int"
    )
    bounds_df = spark.sql(
        "SELECT * FROM {asked}, LATERAL period_bounds(n, y, part)", asked=input_df
    )
    assert_same_rows(bounds_df, PERIOD_BOUNDS_CASES)
    assert "Join" not in get_physical_plan(bounds_df)
    lookup_df = spark.sql(
        "SELECT * FROM period_lookup(3, TIMESTAMP_NTZ'2014-06-30 12:00:00')"
    )
    assert collect_rows(lookup_df) == [SECOND_QUARTER]


@pytest.mark.parametrize(
    ("months", "start", "end", "names"),
    [
        (
            1,
            datetime(2014, 4, 22),
            datetime(2014, 5, 12),
            ["t_2014_04_04", "t_2014_05_05"],
        ),
        (1, datetime(2014, 4, 22), datetime(2014, 5, 1), ["t_2014_04_04"]),
        (
            3,
            datetime(2014, 11, 15),
            datetime(2015, 3, 1),
            ["t_2014_11_01", "t_2015_02_04"],
        ),
        (2, datetime(2015, 6, 20), datetime(2015, 6, 5), ["t_2015_06_07"]),
        (2, datetime(2014, 4, 22), datetime(2014, 3, 1), []),
        (2**31 - 1, datetime(2014, 1, 1), datetime(2015, 1, 1), ["t_2014_01_07"]),
    ],
)
def test_period_calendar_member_names(spark, months, start, end, names):
    requests_df = make_table_df(
        spark, "split_requests", [(1, "t", "at", months, start, end)]
    )
    assert [
        row.member_name for row in periods.period_calendar(requests_df).collect()
    ] == names


@pytest.mark.parametrize(
    "arguments",
    [
        (0, date(2014, 1, 1), date(2015, 1, 1)),
        (1, None, date(2015, 1, 1)),
        (1, date(2014, 4, 22), date(2014, 4, 1)),
        (1, date(1000, 1, 1), date(9000, 1, 1)),
    ],
)
def test_rejects_invalid_split_specs(arguments):
    with pytest.raises(ValueError):
        SplitSpec(*arguments)


@spark_hypothesis_settings
@given(
    st.integers(1, 30),
    st.lists(timestamps | month_starts, min_size=6, max_size=20, unique=True),
)
def test_periods_are_contiguous_and_no_rows_are_lost(spark, months, event_times):
    spec = SplitSpec(months, *sorted(event_times[:2]))
    members = spec.members("t")
    assert all(a.range_end == b.range_start for a, b in pairwise(members))

    request_df = make_table_df(
        spark, "split_requests", [(1, "t", "at", months, spec.start, spec.end)]
    )
    calendar_df = periods.period_calendar(request_df)
    assert (
        collect_rows(calendar_df, "member_name", "period_start", "period_end_excl")
        == members
    )

    df = create_local_df(
        spark, [(ts,) for ts in [*event_times, None]], "at timestamp_ntz"
    )
    assignments = dict(
        collect_rows(periods.assign_period(df, "t", "at", spec), "at", "member_name")
    )
    assert assignments == {
        ts: name
        for ts in event_times
        for name, start, end in members
        if start <= ts.date() < end
    }
    unassigned_df = periods.rows_left_behind(df, "at", spec)
    assert_same_rows([*collect_rows(unassigned_df, "at"), *zip(assignments)], df)


@spark_hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), max_size=8))
def test_member_lookup_picks_first_name_among_matching_ranges(spark, ranges):
    days = [date(2016, 1, 1) + timedelta(days=6 * i) for i in range(21)]
    members = [
        Member(f"m{9 - n}", days[start], days[end])
        for n, (start, end) in enumerate(ranges)
    ]
    assigned_df = create_local_df(spark, zip([*days, None]), "day date").select(
        home_member("day", members)
    )
    expected = [
        min((name for name, start, end in members if start <= day < end), default=None)
        for day in days
    ]
    assert collect_rows(assigned_df) == list(zip([*expected, None]))


def test_member_lookup_scales_to_thousands_of_members(spark):
    members = SplitSpec(1, date(1900, 1, 1), date(2100, 1, 1)).members("t")
    days_df = spark.range(1).select(
        date_add(lit(date(2016, 2, 29)), col("id").cast("int"))
    )
    assert collect_rows(days_df.toDF("day").select(home_member("day", members))) == [
        ("t_2016_02_02",)
    ]


@pytest.mark.parametrize(
    ("last_date", "as_of", "gained"),
    [
        (date(2016, 6, 30), date(2016, 6, 20), []),
        (date(2016, 6, 30), date(2016, 6, 21), [("v_2016_07_12", date(2016, 12, 31))]),
        (date(2016, 6, 15), date(2016, 6, 21), [("v_2016_07_12", date(2016, 12, 31))]),
        (date(2016, 9, 30), date(2018, 1, 1), [("v_2016_10_03", date(2017, 3, 31))]),
        (None, date(2016, 6, 21), []),
    ],
)
def test_rollover_adds_next_six_month_period_when_due(spark, last_date, as_of, gained):
    due_df = rollover.due_views(
        make_table_df(spark, "view_control", [(1, "v", 2, last_date)]), as_of
    )
    assert (
        collect_rows(
            rollover.next_period(due_df, months=6), "member_name", "period_end"
        )
        == gained
    )


def test_time_arithmetic_ignores_session_time_zone_and_rounds_down(spark):
    in_dst_gap = datetime(2016, 3, 13, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    df = create_local_df(spark, zip([in_dst_gap, before_epoch]), "at timestamp_ntz")
    ts_col = col("at")
    assert collect_rows(
        df.select(
            times.floor_to_hour(ts_col), times.to_epoch_units(ts_col, times.SECOND)
        )
    ) == [
        (datetime(2016, 3, 13, 2), (in_dst_gap - datetime(1970, 1, 1)) // times.SECOND),
        (datetime(1969, 12, 31, 23), -1),
    ]
