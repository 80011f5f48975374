"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesmith.session import checkpointed


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _starred(edges: DataFrame, smaller: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself: its larger
    neighbours, or (``smaller``) its smaller ones and the node itself."""
    near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) if smaller else _both_ways(edges)
    low = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = near.join(low, "a")
    if smaller:
        tied = tied.select("b", "low").unionByName(low.select(F.col("a").alias("b"), "low"))
    else:
        tied = tied.where(F.col("b") > F.col("a")).select("b", "low")
    return tied.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``) that is not
    itself the smallest node of its component; ``root`` is that smallest node.

    Each round ties the nodes' larger and then smaller neighbours to their smallest known
    node, so a chain of n nodes takes about log n rounds. Rounds are checkpointed; nodes
    with many links are joined to one row each and gathered nowhere."""
    state = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()
    before = None
    while True:
        state = checkpointed(_starred(_starred(state, smaller=False), smaller=True))
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
