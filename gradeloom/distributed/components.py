"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink by a
constant factor per iteration and the edge count never grows. Neighbours are only aggregated to
their minimum, so high-degree nodes are handled by partial aggregation and skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.distributed.frames import count_by, skew_aware_join
from gradeloom.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node``, ``root`` (the smallest node in its component) and ``size`` for every node
    that has a neighbour. Self-loops and edges with a null endpoint are ignored.
    """
    edges = checkpoint(
        edge_list.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))

    members = edges.toDF("node", "root")
    roots = count_by(members, "root").selectExpr(
        "root AS node", "root", "filas + 1 AS size"
    )
    return roots.unionByName(
        skew_aware_join(members, roots.drop("node"), ["root"], "inner")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    parents = _min_neighbours(edges).toDF("low", "lowest")
    return skew_aware_join(edges, parents, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_aware_join(edges, _min_neighbours(edges), ["high"], "inner")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(hangs) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
