"""Find the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve unique ``(node, parent)`` rows to ``(node, root, depth)``.

    A root is a node whose parent is null or missing from the input. Nodes on or leading into a
    cycle are dropped. Uses pointer jumping: each iteration replaces a node's pointer with its
    ancestor's, doubling the distance covered, so a chain needs ``log2(length)`` iterations. Only
    unresolved nodes are rewritten; once an iteration resolves none, the rest lead into cycles.
    """
    parent_lookup = edges.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    is_root = col("has_parent").isNull()
    current = stage(
        skew_aware_join(edges, parent_lookup, ["parent"], ["node"]).select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
            when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("rooted"),
        )
    )
    resolved = current.where("rooted")
    unresolved = current.where("NOT rooted")
    unresolved_count = unresolved.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        pointers = resolved.unionByName(unresolved).toDF(
            "ancestor", "next", "distance", "arrived"
        )
        current = stage(
            skew_aware_join(unresolved, pointers, ["ancestor"], ["node"], "inner")
            .select("node", "next", col("depth") + col("distance"), "arrived")
            .toDF(*unresolved.columns)
        )
        resolved = resolved.unionByName(current.where("rooted"))
        unresolved = current.where("NOT rooted")
        unresolved_count, previous_count = unresolved.count(), unresolved_count
    return resolved.select("node", col("ancestor").alias("root"), "depth")
