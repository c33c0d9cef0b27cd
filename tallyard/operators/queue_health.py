"""Queue health reports: failure bursts, error rates, device inactivity and peak concurrency."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lead,
    lit,
    max_by,
    median,
    posexplode,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tallyard.functions.calendar import floor_to_month
from tallyard.functions.times import (
    SECOND,
    timestamp_ntz_literal,
    to_epoch_units,
    floor_divide_interval,
)
from tallyard.functions.values import fill_null_label
from tallyard.operators.messages import (
    FAILURE_OUTCOMES,
    DEFAULT_MESSAGE_TYPES,
    MessageTypes,
)
from tallyard.operators.ordered import top_n_per_group, add_prefix_sum
from tallyard.sources.scratch import stage


def poison_runs(classified_df: DataFrame, least_length: int = 5) -> DataFrame:
    """Find runs of at least ``least_length`` consecutive failed messages, across conversations.

    ``trip_seq`` is the message at which a run reaches that length. Runs are found as gaps and
    islands in queue order: failures in one run have the same number of preceding non-failures.
    """
    is_failure = col("outcome").isin(*FAILURE_OUTCOMES)
    flagged_df = stage(
        classified_df.select(
            "seq",
            is_failure.alias("failed"),
            when(is_failure, col("conversation_id")).alias("conversation_id"),
        )
    )
    numbered_df = add_prefix_sum(
        flagged_df, "seq", (~col("failed")).cast("long"), "run"
    )
    failures_df = numbered_df.where("failed")
    runs_df = failures_df.groupBy("run").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("message_count"),
        count_distinct("conversation_id").alias("conversation_count"),
    )
    trip_points_df = (
        top_n_per_group(failures_df, ["run"], ["seq"], least_length, "place")
        .where(col("place") == least_length)
        .select("run", col("seq").alias("trip_seq"))
    )
    return runs_df.join(trip_points_df, "run").drop("run")


def failure_rates(
    classified_data_df: DataFrame, endpoints_df: DataFrame, devices_df: DataFrame
) -> DataFrame:
    """Compute failure rates of classified data messages per quarter, firmware and link kind.

    Counts are pre-aggregated before each join to avoid skew from busy conversations or devices.
    """
    count_columns = ("message_count", *FAILURE_OUTCOMES)
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    quarter = trunc(to_date("enqueued_at"), "quarter").alias("quarter_start")
    return (
        classified_data_df.groupBy("conversation_id", quarter)
        .agg(
            count("*").alias("message_count"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in FAILURE_OUTCOMES
            ),
        )
        .join(endpoints_df, "conversation_id", "left")
        .groupBy("quarter_start", "link_kind", col("peer_id").alias("device_id"))
        .agg(*sum_exprs)
        .join(devices_df, "device_id", "left")
        .groupBy(
            "quarter_start", fill_null_label("firmware"), fill_null_label("link_kind")
        )
        .agg(*sum_exprs)
        .withColumn(
            "failure_rate",
            reduce(add, map(col, FAILURE_OUTCOMES)) / col("message_count"),
        )
    )


def top_error_codes(errors_df: DataFrame, places: int = 5) -> DataFrame:
    """Rank each month's most frequent parsed broker error codes; ties go to the lower code."""
    description_by_seq = struct("seq", "description")
    code_counts_df = (
        errors_df.dropna(subset="error_code")
        .groupBy(floor_to_month("enqueued_at").alias("month_start"), "error_code")
        .agg(
            count("*").alias("error_count"),
            count_distinct("conversation_id").alias("conversation_count"),
            F.max(description_by_seq)["description"].alias("last_description"),
        )
    )
    order_by = [desc("error_count"), "error_code"]
    return top_n_per_group(
        code_counts_df, ["month_start"], order_by, places, "place"
    ).select("month_start", "place", *code_counts_df.columns[1:])


def error_storm_days(
    messages_df: DataFrame,
    message_types: MessageTypes = DEFAULT_MESSAGE_TYPES,
    history_days: int = 28,
    min_history_days: int = 7,
    min_errors: int = 5,
    spike_factor: float = 3.0,
) -> DataFrame:
    """Return daily broker error counts with their trailing median and an ``is_storm`` flag."""
    daily_df = stage(
        messages_df.groupBy(to_date("enqueued_at").alias("day")).agg(
            count("*").alias("messages"),
            count_if(col("message_type") == message_types.error).alias("errors"),
        )
    )
    date_spine_df = daily_df.select(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    # Explode each day to itself and to every later day whose lookback window includes it.
    windowed_df = (
        date_spine_df.join(daily_df, "day", "left")
        .fillna(0)
        .withColumn(
            "queue_day", explode(sequence("day", date_add("day", history_days)))
        )
    )
    is_same_day = col("day") == col("queue_day")
    prior_errors = when(~is_same_day, col("errors"))
    error_count = col("error_count")
    is_storm = (error_count >= min_errors) & (
        error_count > spike_factor * col("usual_errors")
    )
    return (
        windowed_df.groupBy("queue_day")
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("message_count"),
            F.max(when(is_same_day, col("errors"))).alias("error_count"),
            when(count(prior_errors) >= min_history_days, median(prior_errors)).alias(
                "usual_errors"
            ),
        )
        .dropna(subset="message_count")
        .withColumn("is_storm", coalesce(is_storm, lit(False)))
    )


def device_silences(
    messages_df: DataFrame, now: datetime, threshold: timedelta
) -> DataFrame:
    """Find device inactivity gaps longer than ``threshold``; ``silent_until`` is null if ongoing.

    Messages are grouped into time buckets as wide as the threshold. A longer gap cannot fit within
    one bucket, so only each bucket's first and last message are needed, regardless of volume.
    """
    time_bucket = to_epoch_units(col("enqueued_at"), threshold).alias("block")
    buckets_df = messages_df.groupBy("device_id", time_bucket).agg(
        F.min("enqueued_at").alias("first_at"),
        F.max("enqueued_at").alias("silent_from"),
    )
    next_message_at = lead("first_at").over(
        Window.partitionBy("device_id").orderBy("block")
    )
    gap_duration = coalesce("silent_until", timestamp_ntz_literal(now)) - col(
        "silent_from"
    )
    return (
        buckets_df.withColumn("silent_until", next_message_at)
        .where(gap_duration > lit(threshold))
        .select(
            "device_id",
            "silent_from",
            "silent_until",
            floor_divide_interval(gap_duration, SECOND).alias("silent_seconds"),
        )
    )


def conversation_peaks(messages_df: DataFrame) -> DataFrame:
    """Return each day's peak concurrent conversations and peak time, measured at start times.

    A conversation is active from its first to its last message, inclusive. Concurrency at a
    timestamp is the running sum of earlier starts minus stops, plus the starts at that timestamp.
    """
    spans_df = messages_df.groupBy("conversation_id").agg(
        array(F.min("enqueued_at"), F.max("enqueued_at")).alias("ends")
    )
    events_df = stage(
        spans_df.select(posexplode("ends").alias("is_stop", "at"))
        .groupBy("at")
        .agg(F.sum(1 - col("is_stop")).alias("starts"), F.sum("is_stop").alias("stops"))
        .withColumn("tick", to_epoch_units(col("at")))
    )
    cumulative_df = add_prefix_sum(
        events_df, "tick", col("starts") - col("stops"), "open_before"
    )
    active_count = col("open_before") + col("starts")
    return (
        cumulative_df.where(col("starts") > 0)
        .groupBy(to_date("at").alias("queue_day"))
        .agg(
            F.sum("starts").alias("started"),
            F.max(active_count).alias("peak_active"),
            max_by("at", struct(active_count, -col("tick"))).alias("peak_at"),
        )
    )
