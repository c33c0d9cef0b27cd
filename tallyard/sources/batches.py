"""Parquet tables with idempotent batch writes.

Each write attempt uses its own folder and is committed only once its marker file exists.
Partial writes are never visible, and rewriting a committed batch is a no-op. Batches are never
overwritten or renamed, so these guarantees also hold on object stores.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import takewhile
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.sources import files


def format_batch_name(number: int) -> str:
    """Zero-pad a batch number so that batch names sort in numeric order."""
    return f"{number:012d}"


class BatchTable:
    """An append-only Parquet table of named batches, each written at most once.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.path = path
        self.options = dict(options or {})

    def write(
        self,
        batch: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        if self.has(batch):
            return self.read([batch])
        folder = self._attempt(batch, uuid4().hex[:12])
        df.write.options(**self.options).partitionBy(*partition_by).parquet(folder)
        header = {"schema": df.schema.jsonValue(), "notes": dict(notes or {})}
        files.write_text(self.spark, f"{folder}/_batch.json", json.dumps(header))
        files.write_text(self.spark, f"{folder}/_FINISHED")
        return self._scan([folder], df.schema)

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = list(
            self._folders().values() if batches is None else map(self.folder, batches)
        )
        if not folders or None in folders:
            raise FileNotFoundError(f"there is no such finished batch in {self.path}")
        return self._scan(
            folders, StructType.fromJson(self._header(folders[-1])["schema"])
        )

    def before(self, batch: str) -> Iterator[str]:
        """Iterate over the committed batches that sort before ``batch``, in descending order."""
        return (name for name in self.backwards() if name < batch)

    def reaching(self, metadata_key: str, threshold: object, before: str) -> list[str]:
        """Return earlier batches whose running max in ``metadata_key`` is >= ``threshold``."""
        batch_maxima = (
            (batch, self.notes(batch)[metadata_key]) for batch in self.before(before)
        )
        matching = takewhile(
            lambda pair: pair[1] is not None and pair[1] >= threshold, batch_maxima
        )
        return [batch for batch, _ in matching]

    def running_maximum(
        self, metadata_key: str, batch_max: object, before: str
    ) -> dict:
        """Return metadata with the running max, including ``batch_max``; see :meth:`reaching`."""
        previous_batch = next(self.before(before), None)
        values = [
            batch_max,
            previous_batch and self.notes(previous_batch)[metadata_key],
        ]
        return {
            metadata_key: max(
                (value for value in values if value is not None), default=None
            )
        }

    def has(self, batch: str) -> bool:
        """Return whether a batch is committed."""
        return self.folder(batch) is not None

    def folder(self, batch: str) -> str | None:
        """Return a batch's data folder, or None if the batch is not committed."""
        return self._folders(batch).get(batch)

    def notes(self, batch: str) -> dict:
        """Return the custom metadata stored with a batch."""
        return self._header(self.folder(batch))["notes"]

    def backwards(self, pattern: str = "*") -> Iterator[str]:
        """Yield committed batch names in descending order, checking commit markers lazily."""
        for path in files.glob_paths_reversed(
            self.spark, f"{self.path}/tallyard_batch={pattern}"
        ):
            if self.has(batch := unquote(path.rpartition("=")[2])):
                yield batch

    def last(self, pattern: str = "*") -> str | None:
        """Return the last committed batch in name order, or None if there is none."""
        return next(self.backwards(pattern), None)

    def next_number(self) -> str:
        """Return the next sequential batch name; see :func:`format_batch_name`."""
        last_batch = self.last("[0-9]" * len(format_batch_name(0)))
        return format_batch_name(int(last_batch) + 1 if last_batch else 0)

    def mark_applied(self, batch: str) -> None:
        """Record that all of a batch's downstream changes have been applied."""
        files.write_text(self.spark, f"{self.folder(batch)}/_APPLIED")

    def is_applied(self, batch: str) -> bool:
        """Return whether a batch is marked as applied."""
        return bool(self._folders(batch, "_APPLIED"))

    def unapplied(self) -> list[str]:
        """Return the committed batches that are not marked as applied."""
        return sorted(self._folders().keys() - self._folders(marker="_APPLIED").keys())

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).to(schema.toNullable())

    def _header(self, folder: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{folder}/_batch.json"))

    def _attempt(self, batch: str | None, attempt_id: str) -> str:
        name = "*" if batch is None else quote(batch, safe="")
        return f"{self.path}/tallyard_batch={name}/tallyard_attempt={attempt_id}"

    def _folders(
        self, batch: str | None = None, marker: str = "_FINISHED"
    ) -> dict[str, str]:
        marker_paths = files.glob_paths(
            self.spark, f"{self._attempt(batch, '*')}/{marker}"
        )
        folders = [path.rpartition("/")[0] for path in marker_paths]
        return {
            unquote(path.split("/")[-2].partition("=")[2]): path for path in folders
        }


class MergedTable:
    """A keyed merge-on-read table, updated by batches of changes.

    ``merge`` reduces any mix of changes and earlier results to one row per key, with the same
    columns. An update writes only a delta, and readers merge the deltas. Every ``fold_every``
    batches the table is compacted into a full snapshot instead, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 100,
    ):
        self.batches = BatchTable(spark, path)
        self.merge = merge
        self.fold_every = fold_every

    def update(self, batch: str, changes_df: DataFrame) -> None:
        """Idempotently apply changes with one row per key. Batch names must be increasing."""
        active_batches = self.live_batches()
        if len(active_batches) < self.fold_every:
            self.batches.write(batch, changes_df)
        else:
            self.replace(
                batch,
                self.merge(changes_df.unionByName(self.batches.read(active_batches))),
            )

    def replace(self, batch: str, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self.batches.write(batch, df, notes={"whole": True})

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_batches = self.live_batches()
        df = self.batches.read(active_batches)
        return df if len(active_batches) == 1 else self.merge(df)

    def live_batches(self) -> list[str]:
        """Return the names of the latest full snapshot and the delta batches after it."""
        active_batches = []
        for batch in self.batches.backwards():
            active_batches.insert(0, batch)
            if self.batches.notes(batch).get("whole"):
                break
        return active_batches
