"""Receipt reports. Receipts are pre-aggregated before joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyard.functions import calendar
from tallyard.functions.calendar import Member
from tallyard.functions.values import array_sum, fill_null_label, coalesce_zero, total
from tallyard.operators.checks import find_rows_with_reused_ids
from tallyard.operators.periods import period_bounds
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.registry import members_to_df

RECEIPT_KEY = ["receipt_id", "sold_at"]

# Month, quarter, half-year and year.
REPORT_WIDTHS = (1, 3, 6, 12)


def expand_by_period_width(monthly_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode rows into one per ``interval_months`` and derive ``period_start`` from ``month``."""
    if any(width < 1 or 12 % width for width in widths):
        raise ValueError("the widths of a report must divide the year")
    first_month = calendar.period_first_month(col("month"), col("interval_months"))
    return monthly_df.withColumn(
        "interval_months", explode(lit(list(widths)))
    ).withColumn("period_start", calendar.month_start(first_month))


def member_profile(receipts: DataFrame, members: Sequence[Member]) -> DataFrame:
    """Return row count, time span, revenue and top device per member, including empty members."""
    device_stats_df = receipts.groupBy("member_name", "device_id").agg(
        count("*").alias("rows"),
        F.min("sold_at").alias("first"),
        F.max("sold_at").alias("last"),
        F.sum("total_cents").alias("cents"),
    )
    device_row_count = when(isnotnull("device_id"), col("rows"))
    device_sort_key = when(isnotnull("device_id"), struct(-col("rows"), "device_id"))
    member_stats_df = device_stats_df.groupBy("member_name").agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first_sold_at"),
        F.max("last").alias("last_sold_at"),
        F.sum("cents").alias("cents"),
        count("device_id").alias("devices"),
        min_by("device_id", device_sort_key).alias("top_device_id"),
        F.max(device_row_count).alias("top_rows"),
    )
    all_members_df = members_to_df(receipts.sparkSession, members).join(
        member_stats_df, "member_name", "left"
    )
    # The member count is checked against a limit when fetched, so all members fit in one row.
    with_total_df = all_members_df.agg(
        collect_list(struct("*")).alias("members"), F.sum("rows").alias("view_rows")
    ).select(inline("members"), "view_rows")
    return with_total_df.select(
        "member_name",
        coalesce_zero("rows").alias("row_count"),
        coalesce_zero(try_divide("rows", "view_rows")).alias("view_share"),
        "first_sold_at",
        "last_sold_at",
        coalesce_zero("cents").alias("total_cents"),
        coalesce_zero("devices").alias("device_count"),
        "top_device_id",
        coalesce_zero("top_rows").alias("top_device_rows"),
    )


def reused_ids(receipts: DataFrame) -> DataFrame:
    """Return one row per receipt ID that is stored with more than one timestamp."""
    return (
        find_rows_with_reused_ids(receipts, ["receipt_id"], "sold_at")
        .groupBy("receipt_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sold_at").alias("time_count"),
            count_distinct("member_name").alias("member_count"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
            count_distinct("device_id").alias("device_count"),
        )
    )


def period_statements(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return receipt totals for each request's device and numbered period of the year.

    Periods are whole months, so receipts are pre-aggregated to one row per device with an array of
    monthly metrics, bounded by the number of months covered. Each request joins to that row and
    sums the months in its period.
    """
    metric_columns = ("receipt_count", "total_cents", "selling_days")
    day_bit = expr("shiftleft(1L, dayofmonth(sold_at))")
    device_history_df = (
        receipts.dropna(subset="device_id")
        .groupBy("device_id", calendar.month_index("sold_at").alias("month"))
        .agg(
            count("*").alias("receipt_count"),
            total("total_cents").alias("total_cents"),
            bit_count(bit_or(day_bit)).alias("selling_days"),
        )
        .groupBy("device_id")
        .agg(collect_list(struct("month", *metric_columns)).alias("months"))
    )
    periods_df = period_bounds(
        requests, "interval_months", "report_year", "year_part"
    ).withColumns(
        {
            "first": calendar.month_index("start_date"),
            "last": calendar.month_index("end_date"),
        }
    )
    requested_months = F.filter(
        "months", lambda entry: entry.month.between(col("first"), col("last"))
    )
    metric_sums = (array_sum(col("asked")[name]).alias(name) for name in metric_columns)
    return (
        skew_aware_join(periods_df, device_history_df, ["device_id"], ["request_id"])
        .withColumn("asked", requested_months)
        .select("request_id", "start_date", "end_date", *metric_sums)
    )


def period_rollup(
    receipts: DataFrame, devices: DataFrame, widths: Sequence[int] = REPORT_WIDTHS
) -> DataFrame:
    """Aggregate revenue by depot and period for each width, with period-over-period change."""
    monthly_df = (
        receipts.groupBy("device_id", calendar.month_index("sold_at").alias("month"))
        .agg(count("*").alias("receipts"), F.sum("total_cents").alias("cents"))
        .join(devices.select("device_id", "depot"), "device_id", "left")
    )
    period_window = Window.partitionBy("interval_months", "depot").orderBy(
        "period_start"
    )
    previous_start = add_months("period_start", -col("interval_months"))
    is_consecutive = lag("period_start").over(period_window) == previous_start
    change = col("total_cents") - lag("total_cents").over(period_window)
    return (
        expand_by_period_width(monthly_df, widths)
        .groupBy("interval_months", "period_start", fill_null_label("depot"))
        .agg(
            F.sum("receipts").alias("receipt_count"),
            total("cents").alias("total_cents"),
            count_distinct("device_id").alias("device_count"),
        )
        .withColumn("change_cents", when(is_consecutive, change))
    )


def session_takings(sessions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate each session's receipts across members, counting those outside its time range."""
    session_bounds_df = sessions.select("session_id", "created_on", "closed_on")
    session_receipts_df = receipts.dropna(subset="session_id")
    is_outside_session = (col("sold_at") < col("created_on")) | (
        col("sold_at") > col("closed_on")
    )
    stats_df = (
        skew_aware_join(
            session_receipts_df, session_bounds_df, ["session_id"], RECEIPT_KEY, "inner"
        )
        .groupBy("session_id")
        .agg(
            count("*").alias("receipt_count"),
            F.sum("total_cents").alias("total_cents"),
            count_distinct("member_name").alias("member_count"),
            count_if(is_outside_session).alias("outside_count"),
        )
    )
    return session_bounds_df.join(stats_df, "session_id", "left").select(
        "session_id",
        calendar.floor_to_month("created_on").alias("session_month"),
        *(coalesce_zero(name).alias(name) for name in stats_df.columns[1:]),
    )


def late_uploads(uploads: DataFrame, members: Sequence[Member]) -> DataFrame:
    """Summarize uploads per target member, counting those received after its period as late."""
    ranges_df = members_to_df(uploads.sparkSession, members).select(
        "member_name", "range_end"
    )
    days_late = datediff("received_at", "range_end")
    is_late = days_late >= 0
    stats_df = (
        uploads.withColumn("member_name", calendar.home_member("sold_at", members))
        .join(broadcast(ranges_df), "member_name")
        .groupBy("member_name")
        .agg(
            count("*").alias("upload_count"),
            count_if(is_late).alias("late_count"),
            F.sum(when(is_late, col("total_cents"))).alias("late_cents"),
            count_distinct(when(is_late, col("device_id"))).alias("late_devices"),
            F.max(when(is_late, days_late)).alias("max_days_late"),
        )
    )
    all_members_df = ranges_df.select("member_name").join(
        stats_df, "member_name", "left"
    )
    return all_members_df.fillna(
        0, ["upload_count", "late_count", "late_cents", "late_devices"]
    )


def reconcile_sales(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count matching, differing and unmatched keys per month between loaded sales and receipts.

    Both sides are deduplicated by key, keeping the latest sale and the stored receipt with the
    lowest member name.
    """
    amount = struct(col("total_cents").alias("cents"))
    queued_df = (
        sales.dropna(subset=RECEIPT_KEY)
        .groupBy(*RECEIPT_KEY)
        .agg(max_by(amount, struct("seq", "sale_no")).alias("queued"))
    )
    stored_df = receipts.groupBy(*RECEIPT_KEY).agg(
        min_by(amount, "member_name").alias("stored")
    )
    in_both = isnotnull("queued") & isnotnull("stored")
    amounts_match = col("queued.cents").eqNullSafe(col("stored.cents"))
    difference = coalesce_zero("queued.cents").cast("decimal(20, 0)") - coalesce_zero(
        "stored.cents"
    )
    return (
        queued_df.join(stored_df, RECEIPT_KEY, "full")
        .groupBy(calendar.floor_to_month("sold_at").alias("month_start"))
        .agg(
            count_if(in_both & amounts_match).alias("matched_keys"),
            count_if(in_both & ~amounts_match).alias("differing_keys"),
            count_if(isnull("stored")).alias("queue_only_keys"),
            count_if(isnull("queued")).alias("store_only_keys"),
            total(when(in_both, difference)).cast("long").alias("difference_cents"),
        )
    )
