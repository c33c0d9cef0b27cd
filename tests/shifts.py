"""A small partitioned table for testing split, roll and write operations."""

from __future__ import annotations

from datetime import date, datetime

from tallyard.operators.periods import SplitSpec
from tallyard.operators.split import split_table
from tallyard.session import create_local_df

SCHEMA = "id bigint, at timestamp_ntz, cents bigint"
CORRECTION_SCHEMA = (
    "change_no int, change_kind string, id bigint, at timestamp_ntz, new_at timestamp_ntz,"
    " new_cents bigint"
)
SPEC = SplitSpec(1, date(2014, 4, 22), date(2014, 6, 12))
APRIL, MAY, JUNE, JULY = (datetime(2014, month, 1) for month in (4, 5, 6, 7))
END_OF_MAY = datetime(2014, 5, 31, 23, 59, 59, 999_999)

IN_RANGE_ROWS = [(1, APRIL, 10), (2, MAY, 20), (2, END_OF_MAY, None)]
OUT_OF_RANGE_ROWS = [
    (3, datetime(2014, 3, 31, 23, 59, 59), 30),
    (4, JULY, 40),
    (None, None, 50),
]
MEMBERS = ["shifts_2014_04_04", "shifts_2014_05_05", "shifts_2014_06_06"]


def create(warehouse, rows=(*IN_RANGE_ROWS, *OUT_OF_RANGE_ROWS), name="shifts") -> None:
    """Create the unpartitioned source table."""
    df = create_local_df(warehouse.spark, rows, SCHEMA)
    path = f"{warehouse.root}/source/{name}"
    df.coalesce(1).write.parquet(path)
    warehouse.attach(name, path, df.schema)


def split(warehouse, name="shifts"):
    """Split the table into monthly partitions for April, May and June (empty)."""
    return split_table(warehouse, name, ["id"], "at", SPEC)


def create_partitioned_table(warehouse, name="shifts"):
    """Create the source table and split it into monthly partitions."""
    create(warehouse, name=name)
    return split(warehouse, name)


def make_incoming_df(spark, *rows):
    """Create a DataFrame of incoming rows, with a sequence number in the ``no`` column."""
    return create_local_df(
        spark, [(seq, *row) for seq, row in enumerate(rows)], f"no int, {SCHEMA}"
    )


def list_table_names(warehouse) -> set[str]:
    """Return the names of all non-temporary tables and views in the warehouse."""
    tables_df = warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").where(
        "NOT isTemporary"
    )
    return {row.tableName for row in tables_df.collect()}
