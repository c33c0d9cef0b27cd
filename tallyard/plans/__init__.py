"""Predefined jobs that run on a directory of back-office tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write data use
a scratch warehouse and report on what they wrote; the input directory is never modified. If a job's
result is expressible in SQL, ``sql/<job>.sql`` has a DuckDB reference query over the same tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs by name. Jobs are the public functions of this package's public modules."""
    module_names = [
        info.name for info in iter_modules(__path__) if not info.name.startswith("_")
    ]
    return {
        name: job
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(
        path.name.removesuffix(".sql") for path in (files(__name__) / "sql").iterdir()
    )


def get_reference_sql(job: str) -> str:
    """Return the DuckDB query that defines a job's expected result."""
    return (files(__name__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")
