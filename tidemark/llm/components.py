"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest of u and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows of (node, component) for all nodes of ``edges``, whose two columns are ids.

    The component is its smallest node.  Edges are hung to ever smaller
    neighbours, in turn those to larger and those to smaller nodes, until each
    component is a star; that takes about the logarithm of the longest path in
    rounds.  Edges are never gathered per node: each round aggregates a minimum
    and joins it back.  Edges are stored before the first round and twice in each,
    because every step reads them more than once.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges, state = stored(edges, "component-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = _nearest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = stored(up, "component-edges")
        low = _nearest(up)
        edges = low.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(low.select("u", F.col("m").alias("v")))
        edges = stored(edges.filter("u > v").distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").unionByName(centres.withColumn("component", F.col("node")))
