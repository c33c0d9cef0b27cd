"""A Spark catalog database with its root directory, registry and error log."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.functions.quoting import identifier, quote_identifiers, quote_literal
from tallyard.sources import files
from tallyard.sources.error_log import ErrorLog
from tallyard.sources.registry import Registry
from tallyard.sources.scratch import new_scratch_path


class Warehouse:
    """Manages external tables, so catalog statements never move or delete their data files.

    The root directory is self-contained: if a partitioned table is missing from a session's
    catalog, it is re-registered from the registry when opened.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root = files.qualify_path(spark, root)
        self.registry = Registry(spark, f"{root}/registry")
        self.log = ErrorLog(spark, f"{root}/error_log")
        # Cache of the layout and calendar registered in the catalog, keyed by view name.
        self.attached: dict[str, tuple] = {}
        location = quote_literal(f"{root}/managed")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Create a uniquely named database at ``root``, by default a new scratch directory."""
        return cls(
            spark,
            f"tallyard_{uuid4().hex[:12]}",
            root or new_scratch_path(spark, "warehouse"),
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read the table or view currently registered under ``name``."""
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def is_view(self, name: str) -> bool:
        """Return whether a view with this name exists."""
        return self.exists(name) and self._kind(name) == "VIEW"

    def free_name(self, base_name: str) -> str:
        """Return the first unused name among ``base_name``, ``base_name2``, ``base_name3``, ..."""
        candidates = chain([base_name], (f"{base_name}{suffix}" for suffix in count(2)))
        return next(name for name in candidates if not self.exists(name))

    def new_location(self, name: str) -> str:
        """Return a unique directory path for a table's data files."""
        return f"{self.root}/tables/{name}/{uuid4().hex[:12]}"

    def attach(
        self,
        name: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        provider: str = "parquet",
    ) -> None:
        """Register the files at ``path`` as an external table without copying them."""
        partitioning = (
            f"PARTITIONED BY ({quote_identifiers(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({schema.toNullable().toDDL()}) USING {provider}"
            f" {partitioning} LOCATION {quote_literal(files.qualify_path(self.spark, path))}"
        )

    def definition(self, name: str) -> str:
        """Return the table metadata required by :meth:`attach_again`, as JSON."""
        details = self._details(name)
        metadata = {
            key: details.get(key)
            for key in ("location", "provider", "partition_columns")
        }
        return json.dumps({**metadata, "schema": self.read(name).schema.jsonValue()})

    def attach_again(self, name: str, definition: str) -> None:
        """Re-register a table in this session from a definition saved by another session."""
        metadata = json.loads(definition)
        schema = StructType.fromJson(metadata["schema"])
        partition_cols = metadata["partition_columns"] or ()
        self.attach(
            name, metadata["location"], schema, partition_cols, metadata["provider"]
        )
        if partition_cols:
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)}")

    def detach(self, name: str) -> None:
        """Drop a view or external table from the catalog if it exists, keeping its data files."""
        if not self.exists(name):
            return
        table_type = self._kind(name)
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table; dropping it would remove its files"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(name)}"
        )

    def abandon(self, name: str) -> None:
        """Detach a table only if it is stored at a path from :meth:`new_location`."""
        owned_prefix = f"{self.root}/tables/{name}/"
        if self.exists(name) and self._details(name).get("location", "").startswith(
            owned_prefix
        ):
            self.detach(name)

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or redefine an existing one in a single catalog call."""
        command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table."""
        target = self.qualified(new_name)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {target}")
        if self._kind(new_name) == "MANAGED" and self._is_partitioned(new_name):
            # Spark's built-in catalog moves the files but keeps the old partition locations.
            self.spark.sql(f"MSCK REPAIR TABLE {target} SYNC PARTITIONS")

    @contextmanager
    def logging_failures(self, module: str, subject: str) -> Iterator[None]:
        """Write any exception raised in the block to the error log, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.log.record(module, f"{subject}: {error}")
            raise

    def _details(self, name: str) -> dict:
        describe_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(describe_df.first()[0])

    def _kind(self, name: str) -> str:
        return self.spark.catalog.getTable(self.qualified(name)).tableType

    def _is_partitioned(self, name: str) -> bool:
        return any(
            c.isPartition for c in self.spark.catalog.listColumns(self.qualified(name))
        )
