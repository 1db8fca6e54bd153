"""Connected components of an edge table, by repeated contraction.

In each step every vertex joins the neighbour that comes first in a random
order drawn anew per step, and edges are rewritten between the joined
vertices.  The number of steps follows the logarithm of the longest path.
Vertices, edges and assignments stay in Spark; each step is written to shared
storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex of ``edges``.

    ``edges`` has the bigint columns ``a`` and ``b``; repeated, reversed and
    self edges do no harm.  Without edges the result is empty.
    """
    edges = stored(_both_ways(edges))
    joined = edges.select(F.col("a").alias("id"), F.col("a").alias("at")).distinct()
    step = 0
    while not edges.isEmpty():

        def order(vertex: str, seed: int = step) -> Column:
            return F.struct(F.xxhash64(vertex, F.lit(seed)).alias("place"), F.col(vertex).alias("id"))

        target = stored(
            edges.groupBy("a")
            .agg(F.min(order("b")).alias("best"))
            .select(F.col("a").alias("at"), F.least("best", order("a"))["id"].alias("to"))
        )
        joined = joined.join(target, "at", "left").select("id", F.coalesce("to", "at").alias("at"))
        left = target.select(F.col("at").alias("a"), F.col("to").alias("to_a"))
        right = target.select(F.col("at").alias("b"), F.col("to").alias("to_b"))
        moved = edges.join(left, "a").join(right, "b")
        edges = stored(_both_ways(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))))
        step += 1
    joined = stored(joined)
    smallest = joined.groupBy("at").agg(F.min("id").alias("component"))
    return joined.join(smallest, "at").select("id", "component")


def _both_ways(edges: DataFrame) -> DataFrame:
    pairs = edges.where(F.col("a") != F.col("b")).select("a", "b")
    return pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
