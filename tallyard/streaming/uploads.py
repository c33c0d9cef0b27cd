"""Streaming jobs for incoming receipt uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_add,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_date,
    try_element_at,
    when,
)

from tallyard.functions import calendar
from tallyard.functions.calendar import Member
from tallyard.functions.values import fill_null_label, total
from tallyard.operators.rollover import (
    DEFAULT_INTERVAL_MONTHS,
    LEAD_DAYS,
    count_periods_needed,
)
from tallyard.operators.takings import RECEIPT_KEY
from tallyard.operators.writes import build_append_ledger, commit_appends
from tallyard.session import collect_bounded
from tallyard.sources.batches import BatchTable, MergedTable
from tallyard.sources.period_table import PeriodTable
from tallyard.sources.scratch import stage
from tallyard.streaming.index import BatchIndex
from tallyard.streaming.job import StreamJob


class AppendAndRollStream(StreamJob):
    """Appends uploads to a partitioned table, adding each new member shortly before it is needed.

    Rollover is driven by each upload's ``received_at``, and the result matches processing uploads
    one at a time. Batches must arrive in ``upload_no`` order. ``name`` distinguishes this stream
    from others that write to the same table.
    """

    def __init__(
        self,
        table: PeriodTable,
        name: str,
        months: int = DEFAULT_INTERVAL_MONTHS,
        lead_days: int = LEAD_DAYS,
    ):
        super().__init__(
            table.spark, f"{table.warehouse.root}/streams/{table.name}/{name}"
        )
        self.table = table
        self.months = months
        self.lead_days = lead_days
        self.ledger = BatchTable(self.spark, f"{self.folder}/ledger")

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        min_upload_no, max_upload_no = batch_df.agg(
            F.min("upload_no"), F.max("upload_no")
        ).first()
        uploads_df = self._unseen(batch_df, min_upload_no, batch_name)
        members = self.table.refresh()
        new_members = self._openings(uploads_df, members)

        target_member = self.table.home([*members, *new_members])
        if new_members:
            member_names = [m.member_name for m in new_members]
            first_upload_nos = list(new_members.values())
            available_from = try_element_at(
                map_from_arrays(lit(member_names), lit(first_upload_nos)), target_member
            )
            target_member = when(
                available_from.isNull() | (col("upload_no") >= available_from),
                target_member,
            )
        ledger_df = build_append_ledger(
            self.table, uploads_df, ["upload_no"], target_member
        )
        metadata = self.ledger.running_maximum("last_upload", max_upload_no, batch_name)
        commit_appends(
            self.table, ledger_df, self.ledger, batch_name, metadata, list(new_members)
        )

    def result(self) -> DataFrame:
        """Return every processed upload with ``write_status`` and, if inserted, ``member_name``."""
        return self.ledger.read()

    def _unseen(
        self, uploads_df: DataFrame, min_upload_no: int | None, batch_name: str
    ) -> DataFrame:
        """Drop already processed uploads. ``upload_no`` ascends, so few batches need checking."""
        if min_upload_no is None or not (
            prior_batches := self.ledger.reaching(
                "last_upload", min_upload_no, batch_name
            )
        ):
            return uploads_df
        processed_df = self.ledger.read(prior_batches).where(
            col("upload_no") >= min_upload_no
        )
        return stage(
            uploads_df.dropDuplicates(["upload_no"]).join(
                processed_df, "upload_no", "left_anti"
            )
        )

    def _openings(
        self, uploads_df: DataFrame, members: Sequence[Member]
    ) -> dict[Member, int]:
        """Map each member this batch adds to the first ``upload_no`` that can be written to it."""
        if not members:
            return {}
        last_day = calendar.last_covered_day(members)
        last_covered_month = calendar.date_to_month_index(last_day)
        horizon = date_add(to_date("received_at"), self.lead_days)
        periods_needed = count_periods_needed(
            calendar.month_index(horizon) - last_covered_month, self.months
        )
        rollovers_df = (
            uploads_df.where(horizon > lit(last_day))
            .groupBy(periods_needed)
            .agg(F.min("upload_no"))
        )

        new_members: dict[Member, int] = {}
        rollovers = collect_bounded(rollovers_df, calendar.CALENDAR_MONTHS, "periods")
        for period_count, upload_no in sorted(rollovers, key=lambda row: row[1]):
            while len(new_members) < period_count:
                first_month = last_covered_month + 1 + len(new_members) * self.months
                new_members[Member.of(self.table.name, first_month, self.months)] = (
                    upload_no
                )
        return new_members


class PeriodTotalsStream(StreamJob):
    """Maintains revenue per month and pay method; uploads may be out of order or duplicated.

    For each batch, a changelog records each key's new latest upload and the one it supersedes.
    Totals are updated incrementally from the delta and never recomputed. Previous versions come
    from an index in Spark's state store, so the cost of a batch is independent of history size.
    """

    FIGURES = ("receipt_count", "total_cents", "refund_count")

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder, state_partitions)
        self.winners = BatchTable(spark, f"{folder}/winners")
        self.earlier = BatchIndex(self.winners, RECEIPT_KEY, "upload", state_partitions)
        self.totals = MergedTable(spark, f"{folder}/totals", self._add_up)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upload = struct("upload_no", fill_null_label("pay_method"), "total_cents")
        return stream_df.dropna(subset=RECEIPT_KEY).select(
            *RECEIPT_KEY, upload.alias("upload")
        )

    def save(self, batch_df: DataFrame, batch_name: str) -> None:
        latest_df = batch_df.groupBy(*RECEIPT_KEY).agg(F.max("upload").alias("upload"))
        lookup_df = self.earlier.look_up(batch_df, batch_name) or batch_df.limit(0)
        previous_df = lookup_df.withColumnRenamed("upload", "displaced")
        is_newer = isnull("displaced") | (
            col("upload.upload_no") > col("displaced.upload_no")
        )
        changes_df = self.winners.write(
            batch_name, latest_df.join(previous_df, RECEIPT_KEY, "left").where(is_newer)
        )

        uploads_by_sign = create_map(lit(1), "upload", lit(-1), "displaced")
        sign = col("sign")
        cents = col("side.total_cents")
        deltas_df = (
            changes_df.select("sold_at", explode(uploads_by_sign).alias("sign", "side"))
            .dropna(subset="side")
            .select(
                calendar.floor_to_month("sold_at").alias("month_start"),
                "side.pay_method",
                sign.alias("receipt_count"),
                (sign * cents).alias("total_cents"),
                when(cents < 0, sign).alias("refund_count"),
            )
        )
        self.totals.update(batch_name, self._add_up(deltas_df))

    def result(self) -> DataFrame:
        return self.totals.read().where(col("receipt_count") > 0)

    @classmethod
    def _add_up(cls, deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("month_start", "pay_method").agg(
            *(total(name).alias(name) for name in cls.FIGURES)
        )
