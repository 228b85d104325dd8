"""Connected components of an edge list, in few rounds however long its chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return both.join(low, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of the undirected edges ``src, dst``.

    Alternates two steps that hang nodes on smaller ones until each component
    is a star (Kiveris et al., "Connected Components in MapReduce and
    Beyond"); the number of rounds grows with the logarithm of the longest
    chain.  Edges are checkpointed every round.  Loops and repeated edges do
    no harm; NULL ends are ignored.
    """
    nodes = edges.where("src = dst").select(F.col("src").alias("node")).distinct()
    stars = edges.select("src", "dst").where("src != dst").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
        if tuple(state) == seen:
            break
        seen = tuple(state)
        stars = _small_star(_large_star(stars)).checkpoint()
    hung = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    alone = nodes.unionByName(stars.select(F.col("dst").alias("node"))).distinct().join(hung, "node", "left_anti")
    return hung.unionByName(alone.select("node", F.col("node").alias("component")))
