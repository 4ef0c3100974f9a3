"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically, and the edge count never grows. Each step aggregates a minimum per node and joins it
back to the edges, so no task holds a node's entire neighbourhood.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.operators.joins import lookup
from deskledger.sources.store import Store


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_nodes = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_nodes, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(edges, min_nodes, ["high"]).selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) and count(*) > 1 as is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map nodes to the minimum node in their component, given a two-column undirected edge list.

    Returns ``node`` and ``root``. Root nodes have no row of their own.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as high", "least(a, b) as low")
    )
    # Writing tables truncates lineage and, unlike checkpointing, gives the planner accurate sizes.
    scratch = Store.scratch(edge_list.sparkSession, "components")
    tables = cycle(("edges_a", "edges_b"))
    schema = edges.schema.toDDL()
    while True:
        table = next(tables)
        scratch.replace(table, _small_star(_large_star(edges)).distinct())
        edges = scratch.read(table, schema)
        if _has_converged(edges):
            return edges.toDF("node", "root")
