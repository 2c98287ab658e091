"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.storage import stored


def _relink(edges: DataFrame) -> DataFrame:
    """Links both ends of every edge to the smallest node next to one of them.

    The smallest neighbour is an aggregate, so a node with very many edges is
    combined before the shuffle; the join may split it.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    nearby = both.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
    return nearby.unionByName(least.select("a", F.col("least").alias("b"))).filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another; the component is its smallest node.

    ``edges``: a, b. Edges are replaced by edges to ever smaller nodes until
    every node has a single one, to its component.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "components")
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        if new == state:
            break
        state = new
        edges = stored(_relink(edges), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
