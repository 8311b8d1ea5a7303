"""Connected components of a graph held in a DataFrame, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges (a, b)``: ``(node, root)``.

    ``root`` is the smallest node of the component.  Each round first links
    the larger neighbours of every node to its smallest neighbour, then does
    the same with the smaller ones, until only stars are left; long chains
    take a number of rounds that grows with the logarithm of their length.
    Edges never leave the cluster; the stars of each round are checkpointed.
    Loops and repeated edges are allowed, edges with a null end are ignored,
    and no edges give no rows.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state[0] == 0 or state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = materialize(small.union(least.select("a", "least")).distinct())
