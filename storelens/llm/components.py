"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node:
    those above the node (``larger``), or those below it and the node itself."""
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("root"))
    tied = both.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a long, b long)`` that is not the
    smallest of its component, which is the root.  Nodes without edges, nulls
    and loops give no row.

    Rounds of star operations bring every node next to its root; their number
    grows with the logarithm of the longest chain.
    """
    edges, before = stored(edges.where("a != b").distinct(), "components"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_star(_star(edges, True), False), "components")
