"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_paths_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Like :func:`glob_paths`, but yield lazily in reverse order, so stopping early is cheap."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any non-hidden entries that Spark would read."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in statuses
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog cannot resolve it to another location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a subfolder of ``parent``; only the subfolder is deleted on application exit."""
    folder = make_folder(spark, qualify_path(spark, f"{parent}/tallyard-{uuid4().hex}"))
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a subfolder of ``parent``; only the subfolder is deleted when the context exits."""
    folder = make_folder(spark, f"{parent}/block-{uuid4().hex}")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
