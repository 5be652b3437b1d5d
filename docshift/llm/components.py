"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.session import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the smallest of each node and its neighbours.

    Tasks take minimums before the shuffle, and a join can split a node with very many
    neighbours where a window could not.
    """
    least = pairs.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return pairs.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has the columns ``a`` and ``b``.  Every round hangs each node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until all hang on their
    root; the number of rounds grows with the logarithm of the longest path.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _with_least(both).where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # Here every pair has its larger node first.
        smaller = _with_least(larger.distinct())
        hung = smaller.select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")
        )
        edges = materialize(hung.select("e.*").where("node <> root").distinct())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges
        state = seen
