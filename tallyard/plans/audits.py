"""Data quality jobs for partitioned tables and their registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import checks, takings
from tallyard.operators.takings import RECEIPT_KEY
from tallyard.plans._setting import RECEIPTS_TABLE, load_receipt_members
from tallyard.sources.tables import read_table


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the uploads, which would be rejected on insert."""
    return checks.find_key_violations(
        read_table(spark, data_dir, "receipt_uploads"), RECEIPT_KEY
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts outside their member's date range and report the correct member for each."""
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    violations_df = checks.find_range_violations(
        receipts, "sold_at", load_receipt_members(spark, data_dir)
    )
    return violations_df.select(*RECEIPT_KEY, "member_name", "violation", "home_member")


def audit_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and registry mismatches in each view's member ranges."""
    return checks.audit_members(
        read_table(spark, data_dir, "view_members"),
        read_table(spark, data_dir, "view_control"),
    )


def reused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt IDs that are no longer unique now that the date is part of the key."""
    return takings.reused_ids(read_table(spark, data_dir, RECEIPTS_TABLE))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, time span and top device of each receipt member."""
    receipts = read_table(spark, data_dir, RECEIPTS_TABLE)
    return takings.member_profile(receipts, load_receipt_members(spark, data_dir))
