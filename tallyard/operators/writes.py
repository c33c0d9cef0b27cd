"""Insert, upsert, update and delete rows through a partitioned view.

Each job is named and runs in two phases. It first records every row's ``write_status`` in a
write-ahead ledger, then applies that ledger to the members. Jobs are idempotent by name: a rerun
completes an interrupted job and is otherwise a no-op. The ledger also stores a checksum of the
job's input, and reusing a job name with different input raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyard.functions.calendar import Member
from tallyard.operators.checks import find_range_violations, checksum, has_null
from tallyard.operators.rollover import provision_periods
from tallyard.operators.sieve import BroadcastBloomFilter
from tallyard.sources.batches import BatchTable
from tallyard.sources.period_table import PeriodTable, collect_member_names
from tallyard.sources.scratch import stage, temporary_stages


def has_status(*statuses: str) -> Column:
    """Return a predicate matching ledger rows with any of the given statuses."""
    return col("write_status").isin(*statuses)


def append_rows(
    table: PeriodTable, incoming: DataFrame, order: Sequence[str], job: str
) -> DataFrame:
    """Insert rows into their members, rejecting invalid keys and dates that no member covers.

    ``order`` lists the non-null columns that determine which row came first. Rows with the same
    key and ``order`` values are deduplicated. No members are created.

    Returns the ledger: every incoming row with its status (null_key, no_period, duplicate_key or
    inserted) and, if inserted, its ``member_name``.
    """
    ledger = table.ledger("appends")
    metadata = _check_job_input(ledger, job, incoming)
    with temporary_stages(table.spark):
        ledger_df = build_append_ledger(
            table, incoming, order, table.home(table.members())
        )
        return commit_appends(table, ledger_df, ledger, job, metadata)


def build_append_ledger(
    table: PeriodTable, incoming: DataFrame, order: Sequence[str], target_member: Column
) -> DataFrame:
    """Build the ledger for :func:`append_rows`, assigning rows to members with ``target_member``.

    Duplicate and existing keys are detected from the key columns alone. Rows with any other key
    cannot conflict, so their status is assigned without a shuffle.
    """
    _begin_write(table)
    df = table.with_own_types(incoming).withColumn("member_name", target_member)
    conflict_keys_df = stage(_find_conflicting_keys(table, df), "contested")
    candidates_df, conflict_free_df = BroadcastBloomFilter(
        conflict_keys_df.select(*table.key)
    ).split(df)
    earliest_df = _deduplicate_by_key(table, candidates_df, order, F.min)
    accepted_df = earliest_df.join(
        conflict_keys_df.where("_taken"), table.key, "left_anti"
    )
    inserted_status = lit("inserted")
    status_df = accepted_df.withColumn("write_status", inserted_status)
    return (
        _assign_write_status(
            table, candidates_df, order, status_df, otherwise="duplicate_key"
        )
        .unionByName(
            conflict_free_df.withColumn(
                "write_status", coalesce(_rejection_reason(table), inserted_status)
            )
        )
        .withColumn("member_name", when(has_status("inserted"), col("member_name")))
    )


def commit_appends(
    table: PeriodTable,
    ledger_df: DataFrame,
    ledger: BatchTable,
    job: str,
    metadata: Mapping[str, object],
    new_members: Sequence[Member] = (),
) -> DataFrame:
    """Write the ledger, create ``new_members`` and insert the accepted rows, in that order.

    A resumed job reuses its recorded ledger and skips keys that are already stored.
    """
    is_resumed = ledger.has(job)
    ledger_df = ledger.write(job, ledger_df, notes=metadata)
    if ledger.is_applied(job):
        return ledger_df
    provision_periods(table, new_members)
    accepted_df = ledger_df.where(has_status("inserted"))
    if is_resumed:
        accepted_df = accepted_df.withColumn("member_name", table.home(table.members()))
        accepted_df = accepted_df.join(
            _read_candidate_keys(table, accepted_df), table.key, "left_anti"
        )
    table.insert(accepted_df)
    ledger.mark_applied(job)
    return ledger_df


def retry_rows_without_period(
    table: PeriodTable, previous_job: str, order: Sequence[str], job: str
) -> DataFrame:
    """Retry the rows that a previous append rejected because no member covered their date."""
    previous_ledger_df = table.ledger("appends").read([previous_job])
    retry_df = previous_ledger_df.where(has_status("no_period")).drop(
        "write_status", "member_name"
    )
    return append_rows(table, retry_df, order, job)


def upsert_rows(
    table: PeriodTable, incoming: DataFrame, order: Sequence[str], job: str
) -> DataFrame:
    """Upsert the latest row per key by ``order``, replacing all stored rows with that key.

    Returns the ledger: every incoming row with its status (null_key, no_period, superseded,
    inserted or updated). Only members that gain or lose a row are rewritten.
    """
    replaced_member = explode("replaces_in").alias("member_name")
    return replace_rows(
        table,
        f"upsert-{job}",
        decide=lambda: _build_upsert_ledger(table, incoming, order),
        remove=lambda ledger_df: ledger_df.select(*table.key, replaced_member),
        add=lambda ledger_df: ledger_df.where(has_status("inserted", "updated")),
        incoming=incoming,
    )


def apply_corrections(
    table: PeriodTable, corrections: DataFrame, job: str
) -> DataFrame:
    """Update and delete stored rows, moving a row to another member when its date changes.

    Each correction has the target row's key, a unique ``change_no``, a ``change_kind`` of update or
    delete, and ``new_<column>`` for the date and any other column to update; null leaves a value
    unchanged. Only the latest correction per key is applied. An update that changes the date is
    rejected entirely if no member covers the new date, or if the new key already belongs to another
    row or is also requested by another update.

    Returns the ledger: each target row's original values, its correction, its ``new_member_name``
    and a status of deleted, updated, no_period or duplicate_key.
    """
    return replace_rows(
        table,
        f"correct-{job}",
        decide=lambda: _build_correction_ledger(table, corrections),
        remove=lambda ledger_df: ledger_df.where(has_status("deleted", "updated")),
        add=lambda ledger_df: get_corrected_rows(table, ledger_df),
        incoming=corrections,
    )


def get_corrected_rows(table: PeriodTable, ledger_df: DataFrame) -> DataFrame:
    """Return the updated rows from a correction ledger with their new values applied."""
    stored_columns = [*table.columns, "member_name"]
    extra_columns = set(ledger_df.columns) - set(stored_columns)
    updates = {
        c: coalesce(f"new_{c}", c)
        for c in stored_columns
        if f"new_{c}" in extra_columns
    }
    return ledger_df.where(has_status("updated")).withColumns(updates)


def replace_rows(
    table: PeriodTable,
    job: str,
    decide: Callable[[], DataFrame],
    remove: Callable[[DataFrame], DataFrame],
    add: Callable[[DataFrame], DataFrame],
    incoming: DataFrame | None = None,
) -> DataFrame:
    """Delete and insert member rows once per job, and return the job's ledger.

    ``decide`` builds the ledger. Given that ledger, ``remove`` returns the keys and member names to
    delete, and ``add`` returns the rows to insert. A ledger is committed only together with the
    rewritten members, so a job interrupted before then rebuilds it from the current table state.
    """
    _begin_write(table)
    ledger = table.ledger("exchanges")
    rewrites = table.ledger("rewrites")
    metadata = {} if incoming is None else _check_job_input(rewrites, job, incoming)
    if rewrites.has(job):
        return ledger.read([rewrites.notes(job)["ledger"]])
    batch = ledger.next_number()
    ledger_df = ledger.write(batch, decide())

    join_keys = [*table.key, "member_name"]
    deletes_df = remove(ledger_df).select(*join_keys)
    inserts_df = add(ledger_df)
    affected_members = collect_member_names(
        deletes_df.union(inserts_df.select(*join_keys))
    )
    retained_df = table.rows(affected_members).join(deletes_df, join_keys, "left_anti")
    merged_df = retained_df.unionByName(
        table.with_own_types(inserts_df).select(*retained_df.columns)
    )
    table.replace_members(job, affected_members, merged_df, ledger=batch, **metadata)
    return ledger_df


def _check_job_input(
    ledger: BatchTable, job: str, incoming: DataFrame
) -> dict[str, str]:
    """Return the input fingerprint as metadata; raise if the job has run on different input."""
    row_count, digest = incoming.agg(count("*"), checksum(incoming)).first()
    fingerprint = f"{row_count} rows, checksum {digest}"
    if (
        ledger.has(job)
        and (previous := ledger.notes(job).get("input", fingerprint)) != fingerprint
    ):
        raise ValueError(
            f"the job '{job}' has run on other input ({previous}); use a new name"
        )
    return {"input": fingerprint}


def _begin_write(table: PeriodTable) -> None:
    if not table.layout.key_columns:
        raise ValueError(
            f"{table.name} has no key, so its rows cannot be changed one by one"
        )
    table.refresh()


def _rejection_reason(table: PeriodTable) -> Column:
    """Return a row's rejection reason, or null if valid. Expects its target in ``member_name``."""
    return when(has_null(table.key), "null_key").when(
        isnull("member_name"), "no_period"
    )


def _find_conflicting_keys(table: PeriodTable, df: DataFrame) -> DataFrame:
    """Return keys that are duplicated in ``df`` or already stored (flagged as ``_taken``)."""
    key_counts_df = df.groupBy(*table.key).agg(count("*").alias("_claims"))
    duplicate_keys_df = key_counts_df.where(col("_claims") > 1).select(
        *table.key, lit(False).alias("_taken")
    )
    # Referencing the count here as well lets both branches reuse the same shuffle.
    existing_keys_df = _read_candidate_keys(table, df).join(
        key_counts_df.where(col("_claims") > 0), table.key, "left_semi"
    )
    return duplicate_keys_df.union(existing_keys_df.select(*table.key, lit(True)))


def _deduplicate_by_key(
    table: PeriodTable, df: DataFrame, order: Sequence[str], agg_func: Callable
) -> DataFrame:
    """Return each valid key with the ``order`` values of its first or last row, per ``agg_func``."""
    valid_df = df.where(_rejection_reason(table).isNull())
    sort_columns = [column for column in order if column not in table.key]
    if not sort_columns:
        return valid_df.select(*table.key).distinct()
    if len(sort_columns) == 1:
        # Unlike a struct, a numeric column does not force a sort-based aggregation.
        return valid_df.groupBy(*table.key).agg(
            agg_func(sort_columns[0]).alias(sort_columns[0])
        )
    deduplicated_df = valid_df.groupBy(*table.key).agg(
        agg_func(struct(*sort_columns)).alias("_picked")
    )
    return deduplicated_df.select(*table.key, "_picked.*")


def _assign_write_status(
    table: PeriodTable,
    df: DataFrame,
    order: Sequence[str],
    status_df: DataFrame,
    otherwise: str,
) -> DataFrame:
    """Assign each row a ``write_status``. Joining on ``order`` too avoids skew from hot keys."""
    join_keys = list(dict.fromkeys([*order, *table.key]))
    status = coalesce(_rejection_reason(table), "write_status", lit(otherwise))
    joined_df = df.dropDuplicates(join_keys).join(status_df, join_keys, "left")
    return joined_df.withColumn("write_status", status)


def _read_candidate_rows(table: PeriodTable, df: DataFrame) -> DataFrame:
    """Read the stored rows of every member that may share a key with ``df``.

    The date is part of the key, so if all rows are known to be within their member's range, only
    members overlapping the target members are read. Otherwise a key could be in any member.
    """
    return (
        _read_overlapping_members(table, df)
        if table.layout.ranges_hold
        else table.rows()
    )


def _read_candidate_keys(table: PeriodTable, df: DataFrame) -> DataFrame:
    """Read a superset of the stored keys that ``df`` may duplicate, avoiding a full table scan.

    A stored key is either in a member overlapping its target member or misplaced. Appends never
    misplace rows, so the misplaced keys are cached and recomputed only after members are rewritten.
    """
    keys_df = _read_overlapping_members(table, df).select(*table.key)
    layout = table.layout
    if layout.ranges_hold:
        return keys_df
    version = sha256(
        repr([layout.location, *sorted(layout.moved.items())]).encode()
    ).hexdigest()
    misplaced_df = find_range_violations(
        table.rows(), table.date_column, table.members()
    ).select(*table.key)
    return keys_df.union(table.ledger("misplaced").write(version[:16], misplaced_df))


def _read_overlapping_members(table: PeriodTable, df: DataFrame) -> DataFrame:
    members = table.members()
    target_names = set(
        collect_member_names(df.select(table.home(members).alias("member_name")))
    )
    target_members = [
        member for member in members if member.member_name in target_names
    ]
    return table.rows(
        m.member_name for m in members if any(map(m.overlaps, target_members))
    )


def _build_upsert_ledger(
    table: PeriodTable, incoming: DataFrame, order: Sequence[str]
) -> DataFrame:
    df = table.with_own_types(incoming).withColumn(
        "member_name", table.home(table.members())
    )
    latest_df = _deduplicate_by_key(table, df, order, F.max)
    existing_keys_df = (
        _read_candidate_rows(table, df)
        .join(latest_df, table.key, "left_semi")
        .groupBy(*table.key)
        .agg(collect_set("member_name").alias("replaces_in"))
    )
    status = when(isnull("replaces_in"), "inserted").otherwise("updated")
    status_df = latest_df.join(existing_keys_df, table.key, "left").withColumn(
        "write_status", status
    )
    return _assign_write_status(table, df, order, status_df, otherwise="superseded")


def _build_correction_ledger(table: PeriodTable, corrections: DataFrame) -> DataFrame:
    date_column = table.date_column
    new_date_column = f"new_{table.date_column}"
    id_columns = [column for column in table.key if column != date_column]
    update_columns = [
        f"new_{column}" for column in table.columns if column not in id_columns
    ]
    fields = [
        "change_no",
        "change_kind",
        *(c for c in update_columns if c in corrections.columns),
    ]
    latest_df = (
        corrections.where(
            col("change_kind").isin("update", "delete") & ~has_null(table.key)
        )
        .groupBy(*table.key)
        .agg(max_by(struct(*fields), "change_no").alias("_latest"))
        .select(*table.key, "_latest.*")
    )
    targets_df = stage(
        _read_candidate_rows(table, corrections)
        .join(latest_df, table.key)
        .withColumn("new_member_name", table.home(table.members(), new_date_column))
    )

    date_updates_df = targets_df.where(
        (col("change_kind") == "update") & col(new_date_column).isNotNull()
    )
    new_keys_df = date_updates_df.select(
        *id_columns,
        col(new_date_column).alias(date_column),
        "change_no",
        # A row whose key is unchanged is counted below, as the existing row for that key.
        (col(new_date_column) != col(date_column)).cast("int").alias("_claims"),
    )
    distinct_keys_df = new_keys_df.select(*table.key).distinct()
    existing_df = _read_candidate_rows(table, new_keys_df).join(
        distinct_keys_df, table.key, "left_semi"
    )
    conflict_free_df = (
        existing_df.select(*table.key, lit(1).alias("_claims"))
        .unionByName(new_keys_df, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(F.sum("_claims").alias("_claims"), F.min("change_no").alias("change_no"))
        .where(col("_claims") == 1)
        .select("change_no", lit(True).alias("_uncontested"))
    )
    status = (
        when(col("change_kind") == "delete", "deleted")
        .when(isnull(new_date_column), "updated")
        .when(isnull("new_member_name"), "no_period")
        .when(col("_uncontested"), "updated")
        .otherwise("duplicate_key")
    )
    ledger_df = targets_df.join(conflict_free_df, "change_no", "left").withColumn(
        "write_status", status
    )
    return ledger_df.drop("_uncontested")
