"""Registry of partitioned views: their date coverage, members and storage layouts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import lru_cache, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tallyard.functions.calendar import Member
from tallyard.functions.values import coalesce_zero
from tallyard.session import collect_bounded, create_local_df
from tallyard.sources.batches import BatchTable
from tallyard.sources.tables import SCHEMAS

# A view's member list is inlined in query plans and DDL, so its size is checked on every collect.
MAX_MEMBERS = 10_000
MAX_FETCHED_ROWS = 1_000_000

SECTION_SCHEMAS = {
    "views": SCHEMAS["view_control"],
    "members": SCHEMAS["view_members"],
    "layouts": (
        "view_name string, storage string, key_columns array<string>, date_column string,"
        " ranges_hold boolean, location string, structure string, renamed map<string, string>,"
        " last_change string, moved map<string, string>, backup string, copied array<date>"
    ),
}


class TableLayout(NamedTuple):
    """Storage metadata that a new session needs to reattach a partitioned view.

    ``storage`` is the catalog table that holds the members. ``ranges_hold`` is true when every
    row is known to fall within its member's date range, which lets writers prune other members.

    Members are folders under ``location``, unless ``moved`` maps them to another path, or to None
    if they were dropped. ``structure`` is the file schema as JSON, and ``renamed`` maps stored
    column names to their aliases in the view. ``backup`` is the original table's definition, and
    ``copied`` is the half-open date range that the split copied from it.
    """

    view_name: str
    storage: str
    key_columns: Sequence[str]
    date_column: str
    ranges_hold: bool
    location: str | None = None
    structure: str | None = None
    renamed: Mapping[str, str] = {}
    last_change: str | None = None
    moved: Mapping[str, str | None] = {}
    backup: str | None = None
    copied: Sequence[date] | None = None

    @property
    def key(self) -> list[str]:
        """The composite key within a member: the table's key columns plus the date column."""
        return list(dict.fromkeys([*self.key_columns, self.date_column]))


def get_view_members(members_df: DataFrame, view_name: str) -> list[Member]:
    """Return one view's members in chronological order, given the members of all views."""
    view_members_df = members_df.where(col("view_name") == view_name).select(
        *Member._fields
    )
    rows = collect_bounded(view_members_df, MAX_MEMBERS, f"members in {view_name}")
    return _sort_by_range_start(Member(*row) for row in rows)


def parse_view_entry(rows: Sequence[Row]) -> tuple[TableLayout | None, list[Member]]:
    """Parse one view's layout and members from its collected :meth:`Snapshot.rows`."""

    def parse_section(section: str, record_type: type) -> list:
        section_rows = (row for row in rows if row.section == section)
        return [
            record_type(*(row[field] for field in record_type._fields))
            for row in section_rows
        ]

    layouts = parse_section("layouts", TableLayout)
    return layouts[0] if layouts else None, _sort_by_range_start(
        parse_section("members", Member)
    )


def members_to_df(spark: SparkSession, members: Sequence[Member]) -> DataFrame:
    """Convert a list of members to a DataFrame."""
    return create_local_df(
        spark, members, "member_name string, range_start date, range_end date"
    )


@dataclass
class Snapshot:
    """The registry's state at a point in time. Views without a layout are stored externally."""

    views: DataFrame
    members: DataFrame
    layouts: DataFrame

    def rows(self) -> DataFrame:
        """Union the three tables, with a ``section`` column identifying each row's source."""
        section_dfs = [
            getattr(self, name).withColumn("section", lit(name))
            for name in SECTION_SCHEMAS
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
        )

    def remove(self, view_name: str) -> None:
        """Remove a view, its members and its layout."""
        for name in SECTION_SCHEMAS:
            setattr(
                self, name, getattr(self, name).where(col("view_name") != view_name)
            )

    def put_table(self, layout: TableLayout, members: Sequence[Member]) -> None:
        """Upsert a view's layout and replace all of its members."""
        spark = self.views.sparkSession
        is_other_view = col("view_name") != layout.view_name
        members_df = members_to_df(spark, members).withColumn(
            "view_name", lit(layout.view_name)
        )
        self.members = self.members.where(is_other_view).unionByName(members_df)
        self.layouts = self.layouts.where(is_other_view).unionByName(
            create_local_df(spark, [layout], SECTION_SCHEMAS["layouts"])
        )

    def put_coverage(
        self, view_name: str, last_date: date, months: int | None = None
    ) -> None:
        """Upsert a view's last covered date and optional interval. A new view gets the next ID."""
        is_target_view = col("view_name") == view_name
        existing_id = F.min(when(is_target_view, col("view_id")))
        existing_interval = F.max(when(is_target_view, col("interval_months")))
        entry_df = self.views.agg(
            coalesce(existing_id, coalesce_zero(F.max("view_id")) + 1).alias("view_id"),
            lit(view_name).alias("view_name"),
            coalesce(lit(months), existing_interval).alias("interval_months"),
            lit(last_date).alias("last_date"),
        )
        self.views = self.views.where(~is_target_view).unionByName(entry_df)


class Registry:
    """Versioned snapshots; the latest committed one is current. Assumes one writer application."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = BatchTable(spark, path)
        self._editing = Lock()
        self._fetch_once = lru_cache(maxsize=64)(self._fetch)

    def current(self) -> Snapshot:
        """Return the current snapshot, which is isolated from later changes."""
        version = self.snapshots.last()
        if version is None:
            return Snapshot(
                *(
                    create_local_df(self.spark, [], ddl)
                    for ddl in SECTION_SCHEMAS.values()
                )
            )
        snapshot_df = self.snapshots.read([version])
        return Snapshot(
            *(
                snapshot_df.where(col("section") == section).select(
                    StructType.fromDDL(ddl).names
                )
                for section, ddl in SECTION_SCHEMAS.items()
            )
        )

    @contextmanager
    def edit(self) -> Iterator[Snapshot]:
        """Yield a snapshot to modify, and commit it atomically if the block succeeds."""
        with self._editing:
            snapshot = self.current()
            yield snapshot
            self.snapshots.write(
                self.snapshots.next_number(), snapshot.rows().hint("rebalance")
            )

    def members(self, view_name: str) -> list[Member]:
        """Return a view's members in chronological order."""
        return self.entry(view_name)[1]

    def layout(self, view_name: str) -> TableLayout | None:
        """Return a view's storage layout, or None if it is not stored in this warehouse."""
        return self.entry(view_name)[0]

    def entry(self, view_name: str) -> tuple[TableLayout | None, list[Member]]:
        """Return a view's layout and members, both from the same snapshot."""
        version = self.snapshots.last()
        return parse_view_entry(self._fetch_once(version, view_name) if version else [])

    def _fetch(self, version: str, view_name: str) -> list[Row]:
        condition = (col("view_name") == view_name) & (col("section") != "views")
        entries_df = self.snapshots.read([version]).where(condition)
        return collect_bounded(
            entries_df, MAX_MEMBERS + 1, f"registry entries for {view_name}"
        )


def _sort_by_range_start(members: Iterable[Member]) -> list[Member]:
    return sorted(members, key=lambda member: (member.range_start, member.member_name))
