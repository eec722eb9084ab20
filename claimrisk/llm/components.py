"""Connected components of an edge table, by alternating star contractions.

Each pass links the neighbours of every node to the smallest node known around it: first
those larger than the node, then those smaller. The edges turn into one star per component
after a number of passes that grows with the logarithm of its size. A node's neighbours are
never gathered; every step is an aggregate and a join, which adaptive execution can split
where one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir


def _contract(edges: DataFrame) -> DataFrame:
    """One pass over edges (node, low) with node > low."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
    wide = (both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .distinct())
    least = wide.groupBy("node").agg(F.min("low").alias("least"))
    return (wide.join(least, "node").select(F.explode(F.array(
        F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))))
        .select("col.*").where("node > low").distinct())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge to another one.

    ``component`` is the smallest node reachable. Edges may come in any direction and more
    than once; edges with a null end or from a node to itself link nothing. Nodes can be of
    any type that has an order. Each pass is checkpointed, so lost executors repeat one pass.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    mark = None
    while True:
        # Equal count and checksum of all edges: the last pass changed nothing.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark, stars = now, _contract(stars).checkpoint()
    return stars.select("node", F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
