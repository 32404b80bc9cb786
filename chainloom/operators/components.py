"""Connected components of a graph given as an edge table.

Alternates large-star and small-star steps.  A step links each node only to
the smallest node of its neighbourhood, so no step builds pairs within a
neighbourhood.  A node with very many neighbours is a hot join key: the
neighbourhood minima are therefore written out first, which leaves both
sides of each join as plain shuffles that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chainloom.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _minima(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``, written out ahead of its join."""
    return materialize(edges.groupBy("u").agg(F.min("v").alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the neighbourhood."""
    both = _both_ways(edges)
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(_minima(both), "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    Expects edges that point from larger to smaller nodes, as a large-star
    step leaves them.
    """
    low = _minima(edges)
    linked = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(low.select("u", F.col("m").alias("v"))).filter(F.col("u") != F.col("v")).distinct()


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """Write an edge table out; its size and an order-free hash tell when it stops changing."""
    seen = Observation()
    mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    saved = materialize(edges.observe(seen, F.count("*").alias("n"), mark.alias("mark")))
    return saved, (seen.get["n"], seen.get["mark"])


def component_labels(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is connected to.

    ``edges`` has columns ``u`` and ``v`` of one orderable type.  Nodes that
    are the smallest of their component, or have no edge to another node, get
    no row.
    """
    current, mark = _saved(edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct())
    while mark[0]:
        after, after_mark = _saved(_small_star(_large_star(current)))
        if after_mark == mark:
            break
        current, mark = after, after_mark
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each row of ``nodes`` (column ``node``) with its ``cluster``, the smallest node of its component."""
    labels = component_labels(edges)
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cluster")
    )
