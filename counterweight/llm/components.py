"""Distributed connected components using alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is an aggregation
with a map-side combine and a join whose skewed partitions Spark can split, so high-degree nodes
are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from counterweight.llm.tables import aggregate_for_skew_join, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "nvl(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("n_roles")
    )
    return role_counts.filter("n_roles > 1").count() == 0
