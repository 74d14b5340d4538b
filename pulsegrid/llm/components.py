"""Connected components over a graph of document ids, using only joins and aggregations.

Each iteration hooks every node to its smallest neighbour, applies one pointer-jumping step, and rewires the other
edges to the parents (Liu and Tarjan, 2019). Even long chains converge in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.staging import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each non-root ``node`` with its component's minimum id as ``root``."""
    edges = _canonicalize_edges(edges)
    while True:
        edges = materialize_as_parquet(edges)
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("end"), "root"
        )
        nodes = endpoints.groupBy("end").agg(
            F.min("root").alias("parent"),
            F.count("*").alias("degree"),
            F.count_if(F.col("end") != F.col("root")).alias("n_lower"),
        )
        nodes = SkewAwareLookup.of(nodes, "end", "degree", may_broadcast=False)
        if nodes.table.where("n_lower > 0 AND degree > 1").isEmpty():
            return edges
        with_parents = nodes.select(F.col("parent").alias("least")).join(
            edges, F.col("root"), on="node"
        )
        with_parents = nodes.select(F.col("parent").alias("b")).join(
            with_parents, F.col("node"), on="root"
        )
        edges = _canonicalize_edges(
            with_parents.selectExpr("IF(root = least, node, least) AS a", "b")
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
