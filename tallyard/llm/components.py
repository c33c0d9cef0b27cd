"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyard.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized and satisfy ``node > other``. Roots get no output row. In each
    iteration a node takes its smallest neighbour as its parent and moves its other edges to that
    parent, and every edge is shortcut one step towards the root. This converges in few iterations
    even on long chains (Liu and Tarjan 2019). The edge count never grows and adjacency lists are
    never collected: a high-degree node is only a grouping key, or a skewed join key that Spark can
    split.
    """
    while True:
        parents = stage(
            edges.groupBy("node").agg(F.min("other").alias("root")), "hooks"
        )
        is_parent_edge = col("other") == col("root")
        endpoints = when(is_parent_edge, col("node")).otherwise(col("root")), coalesce(
            "above", "other"
        )
        updated_edges = stage(
            edges.join(parents, "node")
            .join(parents.toDF("other", "above"), "other", "left")
            .select(
                greatest(*endpoints).alias("node"),
                least(*endpoints).alias("other"),
                (~is_parent_edge | col("above").isNotNull()).alias("changed"),
            ),
            "links",
        )
        if not updated_edges.where("changed").count():
            return parents
        edges = updated_edges.where(col("node") != col("other")).drop("changed")
