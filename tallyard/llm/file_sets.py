"""Folders of binary files that tasks read and write directly, on any PyArrow filesystem.

Each task attempt writes to unique file names and returns them as manifest entries. Spark commits
the entries as the folder's manifest, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tallyard.session import shuffle_partitions
from tallyard.sources import files

MANIFEST_DIR = "manifest"


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path; raise if it already has a committed manifest."""
    if files.exists(spark, f"{folder}/{MANIFEST_DIR}/_SUCCESS"):
        raise FileExistsError(f"{folder} holds finished files already")
    return files.qualify_path(spark, folder)


def write_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks, commit their manifest entries and return the manifest."""
    entries.write.mode("append").parquet(f"{folder}/{MANIFEST_DIR}")
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{folder}/{MANIFEST_DIR}"
    )


def read_manifest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every file in a folder's manifest."""
    if not files.exists(spark, f"{folder}/{MANIFEST_DIR}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished files")
    manifest = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST_DIR}")
    path = concat(lit(f"{files.qualify_path(spark, folder)}/"), "name")
    return manifest.select(path.alias("path"))


def repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths for parallelism, since each small row refers to a large file."""
    return paths.repartition(shuffle_partitions(paths.sparkSession))


def make_attempt_filename(index: int, suffix: str) -> str:
    """Return a file name that sorts by ``index`` and is unique to this task attempt."""
    return f"{index:06d}-{uuid4().hex[:12]}{suffix}"


def open_output_stream(path: str) -> pa.NativeFile:
    """Open a new file for uncompressed writing, creating its parent directory."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_input_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(fs_path)


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is not URI-escaped and may use the s3a or s3n scheme."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
