"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hour,
    lit,
    make_dt_interval,
    pmod,
    to_date,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_divide_interval(interval: Column, unit: timedelta) -> Column:
    """Divide a day-time interval by ``unit``, rounding toward negative infinity."""
    micros = call_function("div", interval, lit(MICROSECOND))
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def to_epoch_units(time_col: Column, unit: timedelta = MICROSECOND) -> Column:
    """Convert a timestamp to the number of whole units since the Unix epoch."""
    return floor_divide_interval(
        time_col - timestamp_ntz_literal(date(1970, 1, 1)), unit
    )


def floor_to_hour(time_col: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )
