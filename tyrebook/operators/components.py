"""Connected components of a graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets (a set of edges has no repeated row here)."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(node, other)``; a component is its smallest node.

    Each round links every node's larger neighbours to the smallest node it
    knows, then every node's smaller neighbours to the smallest of them.  Both
    keep the components and never add edges, and the loop ends when nothing
    changes: every node then hangs directly on its component's smallest node.
    No node's neighbours are gathered in one row, so a node of any degree works.
    Edges with a null end are left out.
    """
    now = cut_lineage(edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                      .where("node > other").distinct())
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        lowest = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(lowest, "node")
        now = cut_lineage(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                          .union(small.select("node", F.col("least").alias("other")))
                          .where("node > other").distinct())
        before, state = state, _state(now)
    roots = now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return now.select("node", F.col("other").alias("component")).union(roots)
