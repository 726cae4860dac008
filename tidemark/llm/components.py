"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _to_least(links: DataFrame, onward: str) -> DataFrame:
    """Link the neighbours of each node that meet ``onward`` to its least neighbour."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.join(least, "a").where(onward).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node ``a`` or ``b`` of ``links`` but the roots.

    The root is the least node reachable. Alternates large-star and small-star
    steps, which halve the distances to the root, until no link changes. A
    node's links are never gathered: only their minimum is.
    """
    now = stored(links.select("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, "b > a")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = stored(_to_least(down, "true"))
        was, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == was:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
