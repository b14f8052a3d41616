"""Merkle manifest of a dataset: a hash tree per group of rows, and one tree over all groups.

A leaf is the digest of a row's fields. The leaves of a group stand in order, and
every ``ARITY`` neighbours have one parent, the digest of their digests. Every
node carries the interval of leaf ranks it covers. Nodes of one level have
intervals of one width, so a node's ancestor on the next level is found by an
equality join on the interval that contains it, and its siblings are what the
parent covers besides it. Each level joins the one above, from the root down to
the leaves, and no task ever sees more than one run of neighbours.

A row's proof lists its siblings' digests at each level. Whoever holds a row, its
proof and the root can tell whether the row is unchanged.

Defined results: null fields differ from empty ones. Rows without a group form
one of their own, the first. Rows that repeat their order value stand in the order
of their digests; equal rows are leaves of their own. A table without rows has
no root and gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.session import checkpointed

ARITY = 3
#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place there below.
PLACE_BITS = 33
PATH = "array<struct<left: string, right: string>>"


def leaf(*fields: Column) -> Column:
    """Digest of a row's fields: each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, "").cast("binary"), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (``group``, ``order``, ``digest``, ``row``) with ``tree``, ``lo`` and ``n``.

    ``tree`` numbers the groups in order, with gaps; ``lo`` is the rank in the group, ``n`` the group's size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", "order", "digest"]
    dealt = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    dealt = checkpointed(dealt.withColumn("part", F.shiftright("place", PLACE_BITS)))
    spans = dealt.groupBy("part", "group").agg(F.min("place").alias("first"), F.count("*").alias("n_here"))
    whole = Window.partitionBy("group")
    spans = spans.select(
        F.col("part").alias("span_part"), F.col("group").alias("span_group"), F.min("first").over(whole).alias("tree"), F.sum("n_here").over(whole).alias("n"),
        (F.sum("n_here").over(whole.orderBy("part")) - F.col("n_here") - F.col("first")).alias("shift"),
    )
    placed = dealt.join(spans, (F.col("part") == F.col("span_part")) & F.col("group").eqNullSafe(F.col("span_group")))
    return placed.select("tree", "n", (F.col("place") + F.col("shift")).alias("lo"), "digest", "row")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of each level that still has several: ``tree``, ``n``, ``lo``, ``digest`` and their ``children``."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        runs = levels[-1].where(F.col("n") > width)
        width *= ARITY
        children = F.array_sort(F.collect_list(F.struct("lo", "digest")))
        runs = runs.groupBy("tree", "n", (F.col("lo") - F.col("lo") % width).alias("lo")).agg(children.alias("children"))
        levels.append(checkpointed(runs.withColumn("digest", _digest(F.col("children.digest")))))
    return levels


def _tops(level: DataFrame, depth: int) -> DataFrame:
    """Roots among the nodes of a level: those that cover their whole tree, while the level below did not."""
    below = ARITY ** (depth - 1) if depth else 0
    return level.where((F.col("n") > below) & (F.col("n") <= ARITY**depth))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``top`` and ``path``, which start from those in ``above`` (``tree``, ``n``, ``top``, ``path``)."""
    above = above.select("tree", "n", "top", "path", F.lit(0).cast("long").alias("parent"), F.lit(None).cast("array<struct<lo: long, digest: string>>").alias("family"))
    parents = None
    for depth in reversed(range(len(levels))):
        width = ARITY ** (depth + 1)
        over = _tops(above, depth).drop("n")
        over = over if parents is None else over.unionByName(parents)
        nodes = levels[depth].withColumn("parent", F.col("lo") - F.col("lo") % width).join(over, ["tree", "parent"])
        beside = lambda side: F.array_join(F.filter("family", side)["digest"], "")
        left, right = beside(lambda c: c["lo"] < F.col("lo")), beside(lambda c: c["lo"] > F.col("lo"))
        step = F.when(F.col("family").isNull(), F.array().cast(PATH)).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))
        nodes = nodes.withColumn("path", F.concat(step, "path"))
        if depth:
            parents = nodes.select("tree", F.col("lo").alias("parent"), "top", "path", F.col("children").alias("family"))
    return nodes


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """All ``rows`` in a struct ``row``, with ``subroot`` (their group's), ``root`` and ``path``, the proof.

    ``leaf`` names the column that holds the digests. ``path`` holds, level by
    level up to the root, the joined digests of the siblings on the ``left`` and
    on the ``right``.
    """
    keyed = rows.select(rows[group].alias("group"), rows[order].alias("order"), rows[leaf].alias("digest"), F.struct(*(rows[c] for c in rows.columns)).alias("row"))
    levels = _levels(checkpointed(_ranked(checkpointed(keyed))))
    subroots = reduce(DataFrame.unionByName, (_tops(nodes, depth).select("tree", "n", "digest") for depth, nodes in enumerate(levels)))
    subroots = subroots.select(F.lit(0).alias("group"), F.col("tree").alias("order"), "digest", F.struct("tree", "n").alias("row"))
    upper = _levels(checkpointed(_ranked(checkpointed(subroots))))
    root = upper[-1].select("tree", "n", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    above = _paths(upper, root)
    above = checkpointed(above.select("row.tree", "row.n", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path"))
    return _paths(levels, above).select("row", "top.subroot", "top.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run["left"], own, run["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof."""
    return _digest(F.transform(path, lambda run: F.concat(run["left"], run["right"])))
