"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import with_default_settings, is_local
from tallyard.sources import files

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted on exit."""
    return _unique_path(_get_app_scratch_folder(spark), label)


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path with the same lifetime as tables staged in the current scope."""
    return _unique_path(_scoped_folder.get() or _get_app_scratch_folder(spark), label)


def stage(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    This truncates lineage in a way that survives executor loss, enables column pruning in later
    steps, and gives the optimizer accurate size statistics. The files are deleted when the
    enclosing :func:`temporary_stages` block exits, or otherwise on application exit.
    """
    return _stage_to_parquet(_scoped_folder.get(), rows, label)


@contextmanager
def temporary_stages(
    spark: SparkSession, free_shuffles: bool = False
) -> Iterator[Callable[..., DataFrame]]:
    """Delete all tables staged within the block when it exits.

    Yields a function like :func:`stage` for results that must outlive the block. With
    ``free_shuffles``, each step's shuffle files are deleted as soon as its output is written, so
    peak shuffle disk usage is that of the largest step rather than the sum of all steps.
    """
    stage_in_outer_scope = partial(_stage_to_parquet, _scoped_folder.get())
    with (
        files.folder_for_block(spark, _get_app_scratch_folder(spark)) as folder,
        with_default_settings(
            spark, _SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}
        ),
    ):
        token = _scoped_folder.set(folder)
        try:
            yield stage_in_outer_scope
        finally:
            _scoped_folder.reset(token)


def _stage_to_parquet(
    folder: str | None, rows: DataFrame, label: str = "stage"
) -> DataFrame:
    spark = rows.sparkSession
    path = _unique_path(folder or _get_app_scratch_folder(spark), label)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _unique_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid4().hex[:12]}"


def _get_app_scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_scratch_folders:
        _app_scratch_folders[app_id] = files.make_temporary_folder(
            spark, get_checkpoint_folder(spark)
        )
    return _app_scratch_folders[app_id]
