"""Data quality checks for partitioned tables, as queries that return the violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    greatest,
    isnull,
    lead,
    when,
    xxhash64,
)

from tallyard.functions.calendar import Member, home_member
from tallyard.functions.quoting import identifier
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.registry import members_to_df


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum over all columns of ``df``, independent of row order."""
    # xxhash64 skips nulls and rejects maps, so add null flags and cast maps to strings.
    values = [
        (
            col(identifier(name)).cast("string")
            if "map<" in dtype
            else col(identifier(name))
        )
        for name, dtype in sorted(df.dtypes)
    ]
    return F.sum(xxhash64(*values, *map(isnull, values)).cast("decimal(38, 0)"))


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with ``row_count`` and ``violation``.

    The violation is null_key if any key column is null, otherwise duplicate_key.
    """
    violation = when(has_null(key_columns), "null_key").when(
        col("row_count") > 1, "duplicate_key"
    )
    counts = df.groupBy(*key_columns).agg(count("*").alias("row_count"))
    return counts.withColumn("violation", violation).where(col("violation").isNotNull())


def find_range_violations(
    df: DataFrame, date_column: str, members: Sequence[Member]
) -> DataFrame:
    """Return the rows that fall outside the date range of their member table.

    Adds ``violation`` (unknown_member, null_ts, before or after) and ``home_member``, the member
    that the row belongs in, if any.
    """
    timestamp = col(date_column)
    ranges = members_to_df(df.sparkSession, members).toDF(
        "member_name", "_start", "_end"
    )
    violation = (
        when(col("_start").isNull(), "unknown_member")
        .when(timestamp.isNull(), "null_ts")
        .when(timestamp < col("_start"), "before")
        .when(timestamp >= col("_end"), "after")
    )
    return (
        df.join(broadcast(ranges), "member_name", "left")
        .withColumn("violation", violation)
        .where(col("violation").isNotNull())
        .withColumn("home_member", home_member(date_column, members))
        .drop("_start", "_end")
    )


def find_rows_with_reused_ids(
    df: DataFrame, id_columns: Sequence[str], date_column: str
) -> DataFrame:
    """Return all rows whose id has multiple timestamps, which the composite (id, date) key allows."""
    reused_ids = (
        df.groupBy(*id_columns)
        .agg((F.min(date_column) < F.max(date_column)).alias("_reused"))
        .where("_reused")
    )
    return skew_aware_join(df, reused_ids, id_columns, [date_column], "left_semi")


def audit_members(members: DataFrame, views: DataFrame) -> DataFrame:
    """Check that each view's members cover a contiguous date range ending at its ``last_date``.

    ``gap_days`` and ``fit`` (first, joined, gap or overlap) compare a member with those before it.
    ``registry_fit`` is unregistered, past_limit, short (last member only) or ok.
    """
    limits = views.groupBy("view_name").agg(
        date_add(F.max("last_date"), 1).alias("limit")
    )
    view_window = Window.partitionBy("view_name").orderBy("range_start", "member_name")
    max_previous_end = F.max("range_end").over(
        view_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap, limit = col("gap_days"), col("limit")
    return (
        members.join(limits, "view_name", "left")
        .withColumns(
            {
                "gap_days": datediff("range_start", max_previous_end),
                "reach": greatest(max_previous_end, col("range_end")),
                "is_last": lead("member_name").over(view_window).isNull(),
            }
        )
        .select(
            "member_name",
            "view_name",
            "gap_days",
            when(gap.isNull(), "first")
            .when(gap == 0, "joined")
            .when(gap > 0, "gap")
            .otherwise("overlap")
            .alias("fit"),
            when(limit.isNull(), "unregistered")
            .when(col("range_end") > limit, "past_limit")
            .when(col("is_last") & (col("reach") < limit), "short")
            .otherwise("ok")
            .alias("registry_fit"),
        )
    )
