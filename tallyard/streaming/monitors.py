"""Streaming queue health monitors. Batches must arrive in ``seq`` order; late data is kept."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    to_date,
    unix_date,
    when,
)

from tallyard.functions.times import MICROSECOND, floor_to_hour, to_epoch_units
from tallyard.operators.error_context import error_context, filter_near_errors
from tallyard.operators.messages import (
    DEFAULT_MESSAGE_TYPES,
    ListenerSettings,
    MessageTypes,
    judge_messages,
    filter_by_type,
)
from tallyard.operators.ordered import add_prefix_max
from tallyard.sources.batches import BatchTable, MergedTable
from tallyard.sources.scratch import stage
from tallyard.streaming.job import StreamJob


class HourlyOutcomesStream(StreamJob):
    """Counts messages, bytes and late arrivals per hour and outcome.

    A message is late if a preceding message in the queue has a timestamp more than
    ``late_threshold`` newer. Lateness is evaluated per message rather than with a watermark, so it
    does not depend on batch boundaries.
    """

    COUNTS = ("message_count", "late_count", "body_bytes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ListenerSettings,
        late_threshold: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.late_after = late_threshold
        self.hours = MergedTable(spark, f"{folder}/hours", self._add_up)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return judge_messages(stream_df, self.settings).select(
            "seq",
            floor_to_hour(col("enqueued_at")).alias("hour_start"),
            "outcome",
            coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
            to_epoch_units(col("enqueued_at")).alias("tick"),
        )

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.hours.batches.has(batch_name):
            return
        max_event_time = greatest(
            "newest_in_batch", lit(self._newest_tick()).cast("long")
        )
        is_late = max_event_time - col("tick") > self.late_after // MICROSECOND
        counts_df = add_prefix_max(
            batch_df, "seq", col("tick"), "newest_in_batch"
        ).withColumns(
            {"message_count": lit(1), "late_count": when(is_late, 1).otherwise(0)}
        )
        self.hours.update(batch_name, self._add_up(counts_df))

    def result(self) -> DataFrame:
        return self.hours.read().drop("tick")

    def _newest_tick(self) -> int | None:
        live_batches = self.hours.live_batches()
        return (
            self.hours.batches.read(live_batches).agg(F.max("tick")).first()[0]
            if live_batches
            else None
        )

    @classmethod
    def _add_up(cls, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start", "outcome").agg(
            *(F.sum(name).alias(name) for name in cls.COUNTS),
            F.max("tick").alias("tick"),
        )


class ErrorContextStream(StreamJob):
    """Writes each broker error with a summary of the data messages that preceded it.

    An error may have an old timestamp, so message history can never be expired. Message timestamps
    are kept in a narrow, time-ordered table. Each batch skips earlier batches that end before the
    days it needs, and scans only those days of the rest, once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        message_types: MessageTypes = DEFAULT_MESSAGE_TYPES,
        window: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.types = message_types
        self.window = window
        self.history = BatchTable(spark, f"{folder}/history")
        self.contexts = BatchTable(spark, f"{folder}/contexts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_type(stream_df, self.types.data, self.types.error).drop("body")

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        errors_df = filter_by_type(batch_df, self.types.error)
        event_time = col("enqueued_at")
        day, window_start_day = (
            unix_date(to_date(ts)) for ts in (event_time, event_time - lit(self.window))
        )
        is_error = col("message_type") == self.types.error
        # Days have low cardinality, so these sets are safe to collect.
        last_day, error_days, window_start_days = batch_df.agg(
            F.max(day),
            *(
                collect_set(when(is_error, day_col))
                for day_col in (day, window_start_day)
            ),
        ).first()

        data_df = (
            filter_by_type(batch_df, self.types.data)
            .drop("message_type")
            .withColumn("day", day)
        )
        metadata = self.history.running_maximum("last_day", last_day, batch_name)
        self.history.write(
            batch_name, data_df.sortWithinPartitions("day"), notes=metadata
        )
        lookup_days = sorted({*error_days, *window_start_days})
        prior_batches = (
            self.history.reaching("last_day", lookup_days[0], batch_name)
            if lookup_days
            else []
        )
        history_df = self.history.read([batch_name, *prior_batches]).where(
            _build_range_filter(col("day"), lookup_days)
        )
        nearby_df = stage(
            filter_near_errors(errors_df, history_df, self.window), "nearby"
        )
        self.contexts.write(
            batch_name, error_context(errors_df, nearby_df, self.window)
        )

    def result(self) -> DataFrame:
        return self.contexts.read()


def _build_range_filter(column: Column, values: Sequence[int]) -> Column:
    """Match ``column`` against sorted ``values`` with range predicates so Parquet can skip pages."""
    if not values:
        return lit(False)
    if values[-1] - values[0] < len(values):
        return column.between(values[0], values[-1])
    gap_indices = [i for i in range(1, len(values)) if values[i] > values[i - 1] + 1]
    split_index = gap_indices[len(gap_indices) // 2]
    return _build_range_filter(column, values[:split_index]) | _build_range_filter(
        column, values[split_index:]
    )
