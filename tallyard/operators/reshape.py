"""Evolve a partitioned table's schema, or merge it back into an unpartitioned table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tallyard.functions.quoting import identifier
from tallyard.functions.times import timestamp_ntz_literal
from tallyard.sources.batches import BatchTable
from tallyard.sources.period_table import LEDGER_COLUMNS, PeriodTable, backup_name
from tallyard.sources.scratch import stage, temporary_stages
from tallyard.sources.warehouse import Warehouse


def evolve_columns(
    table: PeriodTable, rename: Mapping[str, str] = {}, add: str = ""
) -> None:
    """Rename columns, then add new ones (given as DDL), across all members and the view at once.

    This is a metadata-only change: the registry maps physical names to logical ones, and new
    columns read as null from existing files. Renaming a key or date column, or reusing an existing
    name, is rejected and logged. Repeating the most recent change is a no-op.
    """
    table.refresh()
    added_schema = StructType.fromDDL(add) if add else StructType()
    change_signature = json.dumps([sorted(rename.items()), added_schema.simpleString()])
    if change_signature == table.layout.last_change:
        return
    with table.warehouse.logging_failures(
        "evolve", f"columns of '{table.name}' left as they were"
    ):
        _validate_column_changes(table, rename, added_schema.names)
        schema = table.stored_schema
        for field in added_schema:
            # A renamed column keeps its physical name, so a new column must not reuse it.
            used_names = {name.lower() for name in schema.names}
            candidates = (f"{field.name}{suffix or ''}" for suffix in count())
            physical_name = next(
                name for name in candidates if name.lower() not in used_names
            )
            schema.add(physical_name, field.dataType)
        logical_names = [
            *(rename.get(name, name) for name in table.columns),
            *added_schema.names,
        ]
        column_mapping = {
            old: new
            for old, new in zip(schema.names, logical_names, strict=True)
            if old != new
        }
        table.commit(
            structure=schema.json(),
            renamed=column_mapping,
            last_change=change_signature,
        )
    table.refresh()


def undo_split(
    warehouse: Warehouse, name: str, copied_range: Sequence[date] | None = None
) -> DataFrame:
    """Merge a view and its unmigrated backup rows into one table of the same name, and return it.

    View rows are deduplicated by key: the row with the lowest member name is kept, and the rest are
    written to the table's ``repeats`` ledger. A backup row is restored only if the split did not
    copy it and its key is not in the view, so later updates and deletes are preserved.
    ``copied_range`` is the half-open date range that the split copied; it is required only for an
    imported table.

    A failure is logged and leaves the view in place. Rerunning completes an interrupted merge; once
    the merge is complete, the call only attaches the table if it is missing from the session.
    Members and the backup are not modified.
    """
    output_table = BatchTable(warehouse.spark, f"{warehouse.root}/tables/{name}")
    with warehouse.logging_failures("split", f"merge of '{name}' undone"):
        if warehouse.registry.layout(name) is None and (
            batch_id := output_table.last()
        ):
            if not warehouse.exists(name):
                warehouse.attach(
                    name,
                    output_table.folder(batch_id),
                    output_table.read([batch_id]).schema,
                )
            return warehouse.read(name)

        table, batch_id = PeriodTable.open(warehouse, name), output_table.next_number()
        with temporary_stages(warehouse.spark):
            flagged_df = flag_duplicate_keys(
                table, table.rows(m.member_name for m in table.members())
            )
            deduplicated_df = flagged_df.where("NOT _repeat").drop(
                "_repeat", "member_name"
            )
            merged_df = output_table.write(
                batch_id,
                deduplicated_df.unionByName(_get_unmigrated_rows(table, copied_range)),
            )
            table.ledger("repeats").write(
                batch_id, flagged_df.where("_repeat").drop("_repeat")
            )
        try:
            warehouse.attached.pop(name, None)
            warehouse.detach(name)
            warehouse.attach(name, output_table.folder(batch_id), merged_df.schema)
            with warehouse.registry.edit() as registry:
                registry.remove(name)
        except Exception:
            table.refresh()
            raise
    return warehouse.read(name)


def flag_duplicate_keys(table: PeriodTable, df: DataFrame) -> DataFrame:
    """Add ``_repeat``, which is true if the row's key also exists in a member with a lower name.

    Duplicate keys are computed from the key columns alone and staged. There are usually few, and
    staging tells Spark their size, so it can broadcast them instead of shuffling the full rows.
    """
    if not table.layout.key_columns:
        return df.withColumn("_repeat", lit(False))
    duplicate_keys_df = stage(
        df.groupBy(*table.key)
        .agg(F.min("member_name").alias("_keeper"), F.count("*").alias("_copies"))
        .where(col("_copies") > 1)
    )
    is_duplicate = coalesce(col("_keeper") != col("member_name"), lit(False))
    joined_df = df.join(duplicate_keys_df, table.key, "left")
    return joined_df.select(*map(identifier, df.columns), is_duplicate.alias("_repeat"))


def _validate_column_changes(
    table: PeriodTable, rename: Mapping[str, str], added_columns: Sequence[str]
) -> None:
    if unknown_columns := sorted(rename.keys() - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    if protected_columns := sorted(rename.keys() & set(table.key)):
        raise ValueError(
            f"the key and date columns cannot be changed: {', '.join(protected_columns)}"
        )
    used_names = {
        name.lower() for name in (*table.columns, *LEDGER_COLUMNS, "member_name")
    }
    old_names = {name.lower() for name in rename}
    for new_names, freed_names in (
        (rename.values(), set()),
        (added_columns, old_names),
    ):
        used_names -= freed_names
        for name in new_names:
            if name.lower() in used_names:
                raise ValueError(f"the name {name} is in use")
            used_names.add(name.lower())


def _get_unmigrated_rows(
    table: PeriodTable, copied_range: Sequence[date] | None
) -> DataFrame:
    """Return the backup rows that the split did not copy and whose key is not in the view."""
    if not (copied_range := copied_range or table.layout.copied):
        raise ValueError(f"say which range the split of {table.name} copied")
    (start, end), date_col = copied_range, col(identifier(table.date_column))
    out_of_range = (
        date_col.isNull()
        | (date_col < timestamp_ntz_literal(start))
        | (date_col >= timestamp_ntz_literal(end))
    )
    unmigrated_df = table.as_shown(table.warehouse.read(backup_name(table.name))).where(
        out_of_range
    )
    if table.layout.key_columns:
        view_df = table.rows(member.member_name for member in table.members()).where(
            out_of_range
        )
        join_key = struct(*table.key)
        unmigrated_df = unmigrated_df.join(
            view_df.select(join_key.alias("_key")), join_key == col("_key"), "left_anti"
        )
    return unmigrated_df
