"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.session import checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` for every node that has a link; nodes with one root are connected.

    In each pass every node follows its neighbour that comes first in a hashed
    order, twice, and the links are drawn anew between the nodes reached. The
    hashed order keeps such trails short whatever the numbering, so the graph
    shrinks by a constant factor a pass. Links may repeat and may join a node
    to itself.

    Up to a size limit Spark would gather one side of a join for a broadcast, several of
    them at once. The joins name their method, so the driver holds no nodes.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
    left = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    found = left.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    first = True
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(order("b")).alias("m"))
        up = checkpointed(nearest.select(F.col("a").alias("node"), F.least("m", order("a"))["node"].alias("root")))
        jump = up.select(F.col("node").alias("root"), F.col("root").alias("next"))
        up = checkpointed(up.join(jump.hint("merge"), "root").select("node", F.col("next").alias("root")))
        ends = [up.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        left = checkpointed(left.join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a <> b").distinct())
        if first:
            found, first = up, False
        else:
            step = up.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = checkpointed(found.join(step.hint("merge"), "root", "left").select("node", F.coalesce("next", "root").alias("root")))
    return found
