"""Spatial joins without nested loops.

Radius join: points are placed in Earth-centred kilometres and binned into
cubes whose side is the radius. A chord is never longer than its arc, so any
pair within the radius lies in the same or a neighbouring cube, at the poles
and across the date line alike. The probe side is copied to its 27
neighbouring cubes, the sides are equi-joined on the cube, and the exact
haversine test finishes the job. A coast fills few such cubes, so crowded
ones are split over many tasks by their share of all pairs.

Nearest neighbour: if any target lies within radius r of a query, so does the
nearest one. Queries are answered at a ladder of growing radii; only queries
with nothing found move on, and the last rung covers the whole sphere (or,
in plain degrees, the whole extent of the data).

Both operators work on *distinct positions*: many records share a cell and
many requests share a place, so distances are computed once per pair of
positions and joined back to rows by equality.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgrid.functions.geo import earth_xyz, haversine_km, squared_degrees
from driftgrid.session import checkpointed

_OFFSETS_3D = list(itertools.product((-1, 0, 1), repeat=3))
_OFFSETS_2D = list(itertools.product((-1, 0, 1), repeat=2))

# Radii (km) tried in turn by the nearest-record search; the last covers the sphere.
NEAREST_LADDER_KM = (50.0, 400.0, 20040.0)
# Cell sides (degrees) tried in turn by the nearest-zone search before the full extent.
NEAREST_LADDER_DEG = (0.25, 1.0, 4.0, 16.0)


def _cube(c: Column, side: float) -> Column:
    return F.floor(c / F.lit(side))


# Targets up to this many rows are broadcast; larger target sets are shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, so it may be broadcast.

    The count is an action; pass a materialised frame so it is cheap.
    """
    return df.limit(max_rows + 1).count() <= max_rows


# Aim for so many pieces of work per task, so that hashing deals them out evenly.
PIECES_PER_TASK = 16


def spread(queries: DataFrame, targets: DataFrame, cell: list[str], by: tuple[str, ...] = ("q_lat", "q_lon")) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``piece``, to be joined on ``cell`` and ``piece``.

    The queries of a cell are dealt, by a hash of their columns ``by``, over as many
    pieces as its share of all pairs asks for, and each piece gets its own copy of the cell's targets. There are
    never more pieces than queries, so the copies stay well below the pairs.
    """
    pieces = PIECES_PER_TASK * _fan_out_partitions(queries)
    sizes = [side.groupBy(*cell).agg(F.count("*").cast("double").alias(n)) for side, n in ((queries, "_nq"), (targets, "_nt"))]
    work = checkpointed(sizes[0].join(sizes[1], cell).withColumn("_pairs", F.col("_nq") * F.col("_nt")))
    total = work.agg(F.sum("_pairs")).first()[0] or 1.0
    ways = F.least("_nq", F.ceil(F.col("_pairs") * F.lit(pieces / total))).cast("int")
    ways = work.select(*cell, ways.alias("_ways"))
    q = queries.join(ways, cell).withColumn("piece", F.pmod(F.xxhash64(*by), "_ways").cast("int")).drop("_ways")
    t = targets.join(ways, cell).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))).drop("_ways")
    parts = _fan_out_partitions(queries)
    return q.repartition(parts, *cell, "piece"), t.repartition(parts, *cell, "piece")


def radius_pairs(queries: DataFrame, targets: DataFrame, max_km: float, broadcast_targets: bool = False) -> DataFrame:
    """All (query, target) pairs within ``max_km`` great-circle distance, boundary included.

    ``queries`` has ``q_lat, q_lon`` and ``targets`` has ``t_lat, t_lon``, plus any
    other columns; the result has both sides' columns and ``distance_km``. With
    ``broadcast_targets`` (for a target set of checked size) the query side is
    not shuffled, so all pairs of a query are produced inside one task.
    """
    side = max_km * (1.0 + 1e-9) + 1e-6
    tx, ty, tz = earth_xyz(F.col("t_lat"), F.col("t_lon"))
    t = targets.withColumns({"cx": _cube(tx, side), "cy": _cube(ty, side), "cz": _cube(tz, side), "_tx": tx, "_ty": ty, "_tz": tz})
    if broadcast_targets:
        t = F.broadcast(t)
        queries = queries.repartition(_fan_out_partitions(queries), F.xxhash64("q_lat", "q_lon"))
    qx, qy, qz = earth_xyz(F.col("q_lat"), F.col("q_lon"))
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _OFFSETS_3D])
    q = (queries.withColumns({"_qx": qx, "_qy": qy, "_qz": qz})
         .withColumn("_o", F.explode(offsets))
         .withColumns({"cx": _cube(F.col("_qx"), side) + F.col("_o.a"), "cy": _cube(F.col("_qy"), side) + F.col("_o.b"),
                       "cz": _cube(F.col("_qz"), side) + F.col("_o.c")})
         .drop("_o"))
    keys = ["cx", "cy", "cz"]
    if not broadcast_targets:
        q, t = spread(q, t, keys)
        keys = [*keys, "piece"]
    # Most pairs in neighbouring cubes are too far apart, which the chord tells for less than the arc costs.
    ends = [(F.col(f"_q{n}"), F.col(f"_t{n}")) for n in "xyz"]
    chord2 = sum(((a - b) * (a - b) for a, b in ends), F.lit(0.0))
    d = F.when(chord2 <= F.lit(side * side), haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("t_lat"), F.col("t_lon")))
    return (q.join(t, keys).withColumn("distance_km", d).drop(*keys, *[f"_{s}{n}" for s in "qt" for n in "xyz"])
            .where(F.col("distance_km") <= F.lit(max_km)))


def _fan_out_partitions(df: DataFrame) -> int:
    """Partition count for the input of a join whose output far outgrows it.

    Adaptive execution sizes partitions by input bytes, which would put a
    small input with a large fan-out into a handful of tasks; an explicit
    count (the configured shuffle parallelism) is kept as is.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _grid_pairs(queries: DataFrame, targets: DataFrame, side: float) -> DataFrame:
    """Pairs whose plain-degree distance is at most ``side``, by a 2-D cell join."""
    t = targets.withColumns({"gx": _cube(F.col("t_lat"), side), "gy": _cube(F.col("t_lon"), side)})
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in _OFFSETS_2D])
    q = (queries.withColumn("_o", F.explode(offsets))
         .withColumns({"gx": _cube(F.col("q_lat"), side) + F.col("_o.a"),
                       "gy": _cube(F.col("q_lon"), side) + F.col("_o.b")})
         .drop("_o"))
    q, t = spread(q, t, ["gx", "gy"])
    d2 = squared_degrees(F.col("q_lat"), F.col("q_lon"), F.col("t_lat"), F.col("t_lon"))
    # Named, since a broadcast join would leave the pairs to the few tasks that wrote the queries.
    return (q.join(t.hint("merge"), ["gx", "gy", "piece"]).drop("gx", "gy", "piece")
            .withColumn("d2", d2).where(F.col("d2") <= F.lit(side * side)))


#: Allowance for rounding when a distance is computed again.
SAME_DISTANCE = 1 + 1e-12


def _nearest_of(queries: DataFrame, pair_up: Callable[[DataFrame], DataFrame], dist: str, order: str, payload: list[str]) -> DataFrame:
    """The nearest target of each query among its pairs, ties by ``order``.

    Whole targets can only be compared by sorting, so the least distance is found first
    and no other pair is sorted.
    """
    least = checkpointed(pair_up(queries).groupBy("q_lat", "q_lon").agg(F.min(dist).alias("_least")))
    pairs = pair_up(least).where(F.col(dist) <= F.col("_least") * F.lit(SAME_DISTANCE))
    best = F.min_by(F.struct(dist, *payload), F.struct(dist, order))
    return (pairs.groupBy("q_lat", "q_lon").agg(best.alias("_b"))
            .select("q_lat", "q_lon", *[F.col(f"_b.{c}").alias(c) for c in [dist, *payload]]))


def nearest_record(queries: DataFrame, targets: DataFrame, order: str, payload: list[str],
                   ladder_km: tuple[float, ...] = NEAREST_LADDER_KM) -> DataFrame:
    """For each distinct query position, the target at the least haversine distance.

    ``queries``: ``q_lat, q_lon`` (made distinct here). ``targets``: ``t_lat, t_lon``,
    a tie-breaking column ``order`` (smaller wins) and ``payload`` columns. The
    result has ``q_lat, q_lon, distance_km, order, *payload``.
    """
    remaining = checkpointed(queries.select("q_lat", "q_lon").distinct())
    found = []
    cols = [order, *[c for c in payload if c != order]]
    targets = checkpointed(targets.select("t_lat", "t_lon", *cols))
    small = is_small(targets, BROADCAST_ROW_LIMIT // len(targets.columns))
    for i, r in enumerate(ladder_km):
        hit = checkpointed(_nearest_of(remaining, lambda q: radius_pairs(q, targets, r, broadcast_targets=small), "distance_km", order, cols))
        found.append(hit)
        if i < len(ladder_km) - 1:
            remaining = checkpointed(remaining.join(hit.select("q_lat", "q_lon"), ["q_lat", "q_lon"], "left_anti"))
            if remaining.isEmpty():
                break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_in_degrees(queries: DataFrame, targets: DataFrame, order: str, payload: list[str],
                       ladder_deg: tuple[float, ...] = NEAREST_LADDER_DEG) -> DataFrame:
    """For each distinct query position, the target with the least squared-degree distance.

    The last rung uses a cell as wide as the data's whole extent, so every
    remaining query is answered exactly.
    """
    remaining = checkpointed(queries.select("q_lat", "q_lon").distinct())
    cols = [order, *[c for c in payload if c != order]]
    found = []
    for side in ladder_deg:
        hit = checkpointed(_nearest_of(remaining, lambda q: _grid_pairs(q, targets, side), "d2", order, cols))
        found.append(hit)
        remaining = checkpointed(remaining.join(hit.select("q_lat", "q_lon"), ["q_lat", "q_lon"], "left_anti"))
        if remaining.isEmpty():
            return _union(found)
    ext = (remaining.select(F.col("q_lat").alias("a"), F.col("q_lon").alias("b"))
           .unionByName(targets.select(F.col("t_lat").alias("a"), F.col("t_lon").alias("b")))
           .agg(F.max("a") - F.min("a"), F.max("b") - F.min("b")).first())
    # Cells as wide as 1.5 × the extent keep every pair in a neighbouring cell and
    # within the cell-side radius, since a diagonal is at most √2 × the extent.
    span = 1.5 * max(ext[0] or 0.0, ext[1] or 0.0) + 1.0
    found.append(_nearest_of(remaining, lambda q: _grid_pairs(q, targets, span), "d2", order, cols))
    return _union(found)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
