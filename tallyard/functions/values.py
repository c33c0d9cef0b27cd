"""Strict parsing of integers and timestamps from strings, plus small column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, from_json, lit, when

# Valid input formats. Spark's casts alone would also accept padding, fractions and time zones.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PADDED_INTEGER_PATTERN = r"\A[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*\z"
BLANK_PATTERN = r"\A[ \t\r\n]*\z"

# Label shown in reports for a null or unmatched grouping value.
NULL_PLACEHOLDER = "(none)"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_padded_int(text: Column) -> Column:
    """Parse element text as a 32-bit integer, ignoring surrounding whitespace; 0 if blank."""
    parsed = when(text.rlike(PADDED_INTEGER_PATTERN), text.try_cast("int"))
    return parsed.when(text.rlike(BLANK_PATTERN), 0)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss``; null if invalid."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant lookup array of any length, passed to Spark as a single JSON literal."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a group, ignoring nulls; 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def array_sum(array_col: Column) -> Column:
    """Sum an array of integers; 0 if the array is empty or null."""
    return coalesce_zero(
        aggregate(array_col, lit(0).cast("long"), lambda acc, x: acc + x)
    )


def fill_null_label(column_name: str) -> Column:
    """Replace nulls in a grouping column with ``NULL_PLACEHOLDER``, keeping the column name."""
    return coalesce(column_name, lit(NULL_PLACEHOLDER)).alias(column_name)
