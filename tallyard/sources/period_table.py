"""A table partitioned by calendar period: one catalog partition per member, behind one view."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from tallyard.functions.calendar import Member, home_member
from tallyard.functions.quoting import identifier, quote_literal
from tallyard.session import collect_bounded
from tallyard.sources import files
from tallyard.sources.batches import BatchTable
from tallyard.sources.registry import MAX_MEMBERS, TableLayout
from tallyard.sources.warehouse import Warehouse

# Spark stores an empty partition value under this name, and reads it back as null.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Reserved names of the metadata columns that jobs add to a table's columns in their ledgers.
LEDGER_COLUMNS = {
    "write_status",
    "replaces_in",
    "home_member",
    "old_member",
    "new_member",
}


def backup_name(table: str) -> str:
    """Return the name under which the original table is backed up after a split."""
    return f"{table}_bck"


def collect_member_names(df: DataFrame) -> list[str]:
    """Return the distinct non-null ``member_name`` values, sorted."""
    names_df = df.select("member_name").dropna().distinct()
    return sorted(name for (name,) in collect_bounded(names_df, MAX_MEMBERS, "members"))


class PeriodTable:
    """A partitioned view and its underlying storage table.

    The storage table is partitioned by ``member_name``. The view exposes the registered members
    with the original columns; unregistered partitions stay hidden.

    The registry is the source of truth, so a change takes effect when it is written there.
    :meth:`refresh` syncs the catalog with it after a change, after a failure or in a new session.
    """

    def __init__(self, warehouse: Warehouse, layout: TableLayout):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.layout = layout
        self.name = layout.view_name
        self.date_column = layout.date_column
        self.key = layout.key

    @classmethod
    def open(cls, warehouse: Warehouse, name: str) -> PeriodTable:
        """Open a registered table, attaching it to the session's catalog if needed."""
        layout = warehouse.registry.layout(name)
        if layout is None:
            raise LookupError(f"{name} is not a partitioned table of this warehouse")
        table = cls(warehouse, layout)
        table.refresh()
        return table

    @classmethod
    def stage(
        cls,
        warehouse: Warehouse,
        layout: TableLayout,
        df: DataFrame,
        members: Sequence[Member],
    ) -> PeriodTable:
        """Write rows tagged with ``member_name`` to a new storage table that no view exposes yet.

        Any storage table of the same name left by an interrupted attempt is abandoned.
        """
        if conflicting_columns := LEDGER_COLUMNS.intersection(
            map(str.lower, df.columns)
        ):
            raise ValueError(
                f"the column names {sorted(conflicting_columns)} are reserved"
            )
        warehouse.abandon(layout.storage)
        if warehouse.exists(layout.storage):
            raise ValueError(f"the name {layout.storage} is taken")
        schema_json = (
            layout.structure or df.drop("member_name").schema.toNullable().json()
        )
        location = warehouse.new_location(layout.storage)
        table = cls(
            warehouse,
            layout._replace(location=location, structure=schema_json, moved={}),
        )
        table._for_writing(df).write.partitionBy("member_name").parquet(location)
        table.attach_storage(members)
        return table

    @property
    def stored_schema(self) -> StructType:
        """The physical schema of the data files."""
        return StructType.fromJson(json.loads(self.layout.structure))

    @property
    def columns(self) -> list[str]:
        """The view's column names."""
        return [
            self.layout.renamed.get(name, name) for name in self.stored_schema.names
        ]

    def refresh(self) -> list[Member]:
        """Finish pending partition swaps, sync with the registry and return the members.

        The returned members and ``layout`` come from the same snapshot.
        """
        self._finish_swaps()
        layout, members = self.warehouse.registry.entry(self.name)
        if layout is not None:
            self.layout = layout
            self.mirror(members)
        return members

    def mirror(self, members: Sequence[Member]) -> None:
        """Sync the catalog's storage table, backup and view with the layout and members."""
        warehouse = self.warehouse
        backup_table = backup_name(self.name)
        synced_layout, synced_members = warehouse.attached.get(self.name, (None, None))
        if (synced_layout, synced_members) == (self.layout, members):
            return
        self.attach_storage(members, synced_layout)
        if self.layout.backup and not warehouse.exists(backup_table):
            warehouse.attach_again(backup_table, self.layout.backup)
        if not warehouse.is_view(self.name):
            warehouse.abandon(self.name)
        warehouse.define_view(self.name, self.view_query(members))
        warehouse.attached[self.name] = (self.layout, list(members))

    def attach_storage(
        self, members: Sequence[Member], synced_layout: TableLayout | None = None
    ) -> None:
        """Create or update the storage table, skipping moves already in ``synced_layout``."""
        layout, schema = self.layout, self.stored_schema
        names = {member.member_name for member in members}
        if not self.warehouse.exists(layout.storage):
            schema.add("member_name", "string")
            self.warehouse.attach(
                layout.storage, layout.location, schema, ["member_name"]
            )
            names = names | self._member_folders(layout.location).keys()
            synced_layout = None
        elif new_fields := schema[
            len(self.warehouse.read(layout.storage).columns) - 1 :
        ]:
            self._alter(f"ADD COLUMNS ({new_fields.toDDL()})")
        self.create_members(names - layout.moved.keys())

        applied_moves = (
            synced_layout.moved
            if synced_layout and synced_layout.location == layout.location
            else {}
        )
        pending_moves = dict(layout.moved.items() - applied_moves.items())
        if dropped := [name for name, path in pending_moves.items() if path is None]:
            self.unlink_members(dropped)
        if relocated := {name: path for name, path in pending_moves.items() if path}:
            self._link_members(relocated)

    def commit(self, **changes: object) -> None:
        """Update layout fields in the registry. Call :meth:`refresh` to make them visible."""
        layout, members = self.warehouse.registry.entry(self.name)
        with self.warehouse.registry.edit() as snapshot:
            snapshot.put_table(layout._replace(**changes), members)

    def members(self) -> list[Member]:
        """Return the view's currently registered members."""
        return self.warehouse.registry.members(self.name)

    def stored_members(self) -> list[str]:
        """Return the storage table's partition names, including empty and unregistered ones."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._storage}")
        specs = collect_bounded(partitions_df, MAX_MEMBERS, f"members in {self.name}")
        return [_parse_member_name(spec) for (spec,) in specs]

    def home(self, members: Sequence[Member], time_column: str | None = None) -> Column:
        """Return each row's target member, based on ``time_column`` (default: the date column)."""
        return home_member(time_column or self.date_column, members)

    def view(self) -> DataFrame:
        """Read the user-facing view."""
        return self.warehouse.read(self.name)

    def rows(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read stored rows with ``member_name``, pruning to the partitions in ``names`` if given."""
        df = self.warehouse.read(self.layout.storage)
        member_col = col("member_name")
        if names is not None:
            names = list(names)
            df = df.where(
                member_col.isin(names) | (member_col.isNull() & lit("" in names))
            )
        return df.selectExpr(
            *self._shown_columns(), "coalesce(member_name, '') AS member_name"
        )

    def as_shown(self, stored_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project rows with the table's original columns to the view's, plus ``extra_columns``."""
        missing_fields = [
            field for field in self.stored_schema if field.name not in stored_df.columns
        ]
        aligned_df = stored_df.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )
        return aligned_df.selectExpr(
            *map(identifier, extra_columns), *self._shown_columns()
        )

    def ledger(self, job_type: str) -> BatchTable:
        """Return the table where jobs of this type record their decisions, one batch per job."""
        return BatchTable(
            self.spark, f"{self.warehouse.root}/ledgers/{self.name}/{job_type}"
        )

    def view_query(self, members: Sequence[Member]) -> str:
        """Build the SQL query that defines a view over the given members."""
        names = ", ".join(quote_literal(member.member_name) for member in members)
        condition = f"member_name IN ({names})" if members else "false"
        return f"SELECT {', '.join(self._shown_columns())} FROM {self._storage} WHERE {condition}"

    def show(self, members: Sequence[Member]) -> None:
        """Redefine the view over exactly these members, before the registry is updated."""
        self.warehouse.attached.pop(self.name, None)
        self.warehouse.define_view(self.name, self.view_query(members))

    def create_members(self, names: Iterable[str]) -> None:
        """Add a partition for each member that does not exist yet."""
        self._add_partitions(dict.fromkeys(names, ""))

    def create_empty_members(self, names: Sequence[str]) -> None:
        """Create partitions for unregistered members, ensuring that they are empty.

        Existing hidden rows under any of these names stay hidden, as ``<name>_unlisted``.
        """
        locations, moves = self.locations(), {}
        for name in names:
            if name in locations and files.has_data(self.spark, locations[name]):
                candidates = (f"{name}_unlisted{suffix or ''}" for suffix in count())
                moves[
                    next(
                        candidate
                        for candidate in candidates
                        if candidate not in locations
                    )
                ] = locations[name]
            elif self.layout.moved.get(name, name):
                continue
            new_location = self.warehouse.new_location(self.layout.storage)
            moves[name] = files.make_folder(self.spark, new_location)
        if moves:
            self.commit(moved={**self.layout.moved, **moves})
            self.refresh()
        self.create_members(names)

    def unlink_members(self, names: Sequence[str]) -> None:
        """Drop partitions from the storage table without deleting their files."""
        if names:
            self._alter("DROP IF EXISTS " + ", ".join(map(_partition_clause, names)))

    def locations(self) -> dict[str, str]:
        """Return the storage location of each member."""
        all_locations = {
            **self._member_folders(self.layout.location),
            **self.layout.moved,
        }
        return {name: path for name, path in all_locations.items() if path}

    def with_own_types(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table's types. ``df`` must contain all of the table's columns."""
        schema = self.rows().drop("member_name").schema
        return df.withColumns(
            {f.name: col(identifier(f.name)).cast(f.dataType) for f in schema}
        )

    def insert(self, df: DataFrame) -> None:
        """Append rows to their ``member_name`` partitions without validating keys or dates."""
        member_col = coalesce(
            "member_name", raise_error(f"a row names no member of {self.name}")
        )
        self._for_writing(df.withColumn("member_name", member_col)).write.insertInto(
            self._storage
        )

    def replace_members(
        self, job: str, names: Sequence[str], df: DataFrame, **notes: str
    ) -> None:
        """Overwrite only the given partitions, at most once per job.

        The new files are fully written before the registry atomically switches the partitions to
        them, and the old files are retained, so an interrupted swap can always be completed.
        """
        notes = {"members": names, **notes}
        self.ledger("rewrites").write(
            job, self._for_writing(df), ["member_name"], notes
        )
        self.refresh()

    def _finish_swaps(self) -> None:
        rewrites = self.ledger("rewrites")
        for job in rewrites.unapplied():
            folder = rewrites.folder(job)
            paths = self._member_folders(folder)
            moves = {
                name: paths.get(name)
                or files.make_folder(self.spark, f"{folder}/empty-{index}")
                for index, name in enumerate(rewrites.notes(job)["members"])
            }
            self.commit(
                moved={**self.warehouse.registry.layout(self.name).moved, **moves}
            )
            rewrites.mark_applied(job)

    def _shown_columns(self) -> list[str]:
        name_pairs = zip(self.stored_schema.names, self.columns, strict=True)
        return [
            f"{identifier(stored_name)} AS {identifier(alias)}"
            for stored_name, alias in name_pairs
        ]

    def _for_writing(self, df: DataFrame) -> DataFrame:
        """Rename to the stored column names, cluster by member and sort by date within each file.

        The rebalance hint lets Spark split a large member across tasks, and sorting lets narrow
        date range queries skip most row groups.
        """
        selected_df = df.select(*map(identifier, self.columns), "member_name")
        renamed_df = selected_df.toDF(*self.stored_schema.names, "member_name")
        clustered_df = renamed_df.hint("rebalance", "member_name")
        return clustered_df.sortWithinPartitions(
            "member_name", identifier(self.date_column)
        )

    def _link_members(self, locations: Mapping[str, str]) -> None:
        clauses = {
            name: f"LOCATION {quote_literal(path)}" for name, path in locations.items()
        }
        for name in sorted(clauses.keys() & set(self.stored_members())):
            self._alter(f"{_partition_clause(name)} SET {clauses[name]}")
        self._add_partitions(clauses)

    @property
    def _storage(self) -> str:
        return self.warehouse.qualified(self.layout.storage)

    def _member_folders(self, folder: str) -> dict[str, str]:
        paths = files.glob_paths(self.spark, f"{folder}/member_name=*")
        return {_parse_member_name(path): path for path in paths}

    def _add_partitions(self, clauses: Mapping[str, str]) -> None:
        # Avoid IF NOT EXISTS: Spark's built-in catalog would reset existing partition locations.
        if new_names := sorted(clauses.keys() - set(self.stored_members())):
            self._alter(
                "ADD "
                + " ".join(
                    f"{_partition_clause(name)} {clauses[name]}" for name in new_names
                )
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._storage} {clause}")


def _partition_clause(name: str) -> str:
    return f"PARTITION (member_name = {quote_literal(name or DEFAULT_PARTITION_NAME)})"


def _parse_member_name(partition_path: str) -> str:
    name = unquote(partition_path.rpartition("=")[2])
    return "" if name == DEFAULT_PARTITION_NAME else name
