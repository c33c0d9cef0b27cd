"""Append-only error log shared by all jobs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    localtimestamp,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from tallyard.session import create_local_df
from tallyard.sources.batches import BatchTable

LOG_SCHEMA = (
    "log_id bigint, logged_at timestamp_ntz, module_name string, log_text string,"
    " origin string, source_id bigint, detail string"
)


class ErrorLog:
    """A log of error messages by module. ``origin`` and ``source_id`` identify the source."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.batches = BatchTable(spark, path)

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self.batches.read() if self.batches.last() else self._no_entries()

    def append(self, batch: str, entries_df: DataFrame) -> None:
        """Append a batch idempotently. ``logged_at`` defaults to now, other columns to null.

        If the ``log_id`` column is missing, IDs are generated by hashing and offset by 2**62, so
        jobs need no coordination and the IDs cannot collide with those of an imported log.
        """
        if "log_id" not in entries_df.columns:
            id_hash = xxhash64(lit(batch), monotonically_increasing_id())
            entries_df = entries_df.withColumn(
                "log_id", shiftrightunsigned(id_hash, 2) + 2**62
            )
        if "logged_at" not in entries_df.columns:
            entries_df = entries_df.withColumn("logged_at", localtimestamp())
        empty_df = self._no_entries()
        aligned_df = empty_df.unionByName(entries_df, allowMissingColumns=True).select(
            empty_df.columns
        )
        self.batches.write(batch, aligned_df)

    def append_missing(self, entries_df: DataFrame) -> None:
        """Append the entries whose (``origin``, ``source_id``) key is not already in the log."""
        self.append(
            uuid4().hex,
            entries_df.join(self.read(), ["origin", "source_id"], "left_anti"),
        )

    def record(self, module: str, message: str, about: str | None = None) -> None:
        """Append a job-level entry. ``about`` is the affected table, stored in ``detail``."""
        schema = "origin string, module_name string, log_text string, detail string"
        entry_df = create_local_df(
            self.spark, [(module, module, message, about)], schema
        )
        self.append(uuid4().hex, entry_df)

    def _no_entries(self) -> DataFrame:
        return create_local_df(self.spark, [], LOG_SCHEMA)
