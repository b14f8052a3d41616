"""Fishing grounds: places where hauls with a high catch lie close together.

This is clustering by density. A good haul with clearly more good neighbours than
usual is dense; dense hauls within reach of each other, also through chains, are
one hotspot, and other good hauls beside a dense one join the nearest. Neighbours
are found by the radius join, which splits crowded waters over many tasks.

Pairs of neighbours grow with the square of the hauls in a place, so they are
counted or compared as they are found and never stored. Dense hauls are first
gathered in cubes so small that hauls in cubes that touch are surely within
reach. Only between groups of such cubes do single hauls decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.operators.components import components
from driftgrid.operators.model import exact_median
from driftgrid.operators.ordering import with_positions
from driftgrid.operators.reach import around, cube_of
from driftgrid.operators.spatial import radius_pairs
from driftgrid.session import checkpointed

REACH_KM = 10.0
DENSE_TIMES = 1.5
#: Allowance for rounding when a distance is computed again.
SAME_DISTANCE = 1 + 1e-12


def hauls(catch: DataFrame) -> DataFrame:
    """``haul`` (ship and set), mean position and summed count of every haul with a count."""
    grouped = catch.groupBy("ship", "set").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.sum("total_number").alias("catch"))
    return grouped.where("catch is not null").select(F.struct("ship", "set").alias("haul"), "lat", "lon", "catch")


def _side(hauls: DataFrame, side: str, *more: str) -> DataFrame:
    return hauls.select(F.col("node").alias(side), F.col("lat").alias(f"{side}_lat"), F.col("lon").alias(f"{side}_lon"), *more)


def _rooted(dense: DataFrame, reach_km: float) -> DataFrame:
    """``node`` and ``root`` of every dense haul; hauls linked within reach, also through chains, have one root."""
    placed = dense.withColumn("cube", cube_of("lat", "lon", reach_km / 4))
    cubes = checkpointed(placed.select("cube").distinct())
    touching = cubes.select(F.col("cube").alias("a"), F.explode(around(F.col("cube"))).alias("b")).join(cubes.withColumnRenamed("cube", "b"), "b")
    groups = cubes.join(components(touching).withColumnRenamed("node", "cube"), "cube", "left").select("cube", F.coalesce("root", "cube").alias("group"))
    grouped = checkpointed(placed.join(groups, "cube").select("node", "lat", "lon", "group"))
    sides = [_side(grouped, s, F.col("group").alias(n)) for s, n in (("q", "a"), ("t", "b"))]
    links = radius_pairs(*sides, reach_km).where("a < b").select("a", "b").distinct()
    return grouped.join(components(links).withColumnRenamed("node", "group"), "group", "left").select("node", F.coalesce("root", "group").alias("root"))


def _nearest(hauls: DataFrame, dense: DataFrame, reach_km: float) -> DataFrame:
    """``node`` of every haul with a dense one within reach, and the nearest ``t``, ties by the order of hauls."""
    q, t = _side(hauls, "q"), _side(dense, "t")
    least = checkpointed(radius_pairs(q, t, reach_km).groupBy("q").agg(F.min("distance_km").alias("least")))
    # Only the nearest go on, so that few rows are sorted.
    close = radius_pairs(q.join(least, "q"), t, reach_km).where(F.col("distance_km") <= F.col("least") * F.lit(SAME_DISTANCE))
    return close.groupBy(F.col("q").alias("node")).agg(F.min(F.struct("distance_km", "t"))["t"].alias("t"))


def hotspots(catch: DataFrame, reach_km: float = REACH_KM, dense_times: float = DENSE_TIMES) -> tuple[DataFrame, DataFrame]:
    """Hauls in a hotspot with its number, size and catch; and one row per hotspot.

    ``catch`` holds clean catch rows. A haul is good if its catch is above the
    median, and dense if it has more than ``dense_times`` the mean number of good
    neighbours, itself included.
    """
    every = checkpointed(hauls(catch))
    good = checkpointed(with_positions(every.where(F.col("catch") > exact_median(every, "catch")), "haul", "node"))
    counts = checkpointed(radius_pairs(_side(good, "q"), _side(good, "t"), reach_km).groupBy(F.col("q").alias("node")).agg(F.count("*").alias("n")))
    usual = counts.agg(F.avg("n")).first()[0] or 0.0
    crowded = counts.where(F.col("n") > dense_times * usual).select("node")
    dense = checkpointed(good.join(crowded, "node"))
    rooted = checkpointed(_rooted(dense, reach_km))
    nearest = _nearest(good.join(crowded, "node", "left_anti"), dense, reach_km)
    joined = nearest.join(rooted.withColumnRenamed("node", "t"), "t").select("node", "root", F.lit(False).alias("dense"))
    members = checkpointed(rooted.select("node", "root", F.lit(True).alias("dense")).unionByName(joined).join(good, "node"))

    spots = members.groupBy("root").agg(
        F.count("*").alias("hotspot_hauls"), F.sum("catch").alias("hotspot_catch"), F.min("haul").alias("first"),
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    spots = spots.withColumn("order", F.struct(-F.col("hotspot_hauls"), F.col("first")))
    spots = checkpointed(with_positions(spots, "order", "hotspot"))
    rows = members.join(spots.select("root", "hotspot", "hotspot_hauls", "hotspot_catch"), "root")
    listed = spots.select("hotspot", "lat", "lon", "hotspot_hauls", "hotspot_catch")
    return rows.select("haul.ship", "haul.set", "lat", "lon", "catch", "dense", "hotspot", "hotspot_hauls", "hotspot_catch"), listed
