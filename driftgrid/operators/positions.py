"""Repair of tow positions from the usual place of their station.

Coordinates are mistyped (a lost sign moves a tow to another ocean) or missing,
while the station of a tow is always known and stays where it is. Its usual place is
the median of its tows, which a few wrong positions cannot sway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.functions.geo import haversine_km
from driftgrid.operators.ingest import distinct_samples, position_problem
from driftgrid.session import checkpointed

MIN_TOWS = 3
REACH_KM = 25.0
#: Widths in degrees of the ranges that the search for a median narrows down to.
RANGES = (0.1, 0.0001)


def middle_values(values: DataFrame, keys: list[str], col: str, ranges: tuple[float, ...] = RANGES) -> DataFrame:
    """Exact median ``middle`` of ``col`` per key, and the number ``rows`` of its values.

    Even counts take the lower middle value. Values are counted first, so equal
    ones cost one row. Counts by range then say which range of a key holds its middle,
    and only that range is looked at more closely: no task ever sorts all
    values of a key that holds a large part of the data.
    """
    left = checkpointed(values.groupBy(*keys, col).agg(F.count("*").alias("n")))
    sought = left.groupBy(*keys).agg(F.sum("n").alias("rows")).withColumn("rank", F.floor((F.col("rows") + 1) / 2))
    upto = Window.partitionBy(*keys).orderBy("part")

    def narrowed(counts: DataFrame, sought: DataFrame) -> DataFrame:
        """Per key, the part in which the running count reaches the rank sought, and the rank within it."""
        running = counts.withColumn("upto", F.sum("n").over(upto)).join(sought, keys)
        reached = running.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        return reached.select(*keys, "part", "rows", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))

    for width in ranges:
        left = left.withColumn("part", F.floor(F.col(col) / width))
        found = checkpointed(narrowed(left.groupBy(*keys, "part").agg(F.sum("n").alias("n")), sought))
        left = left.join(found.select(*keys, "part"), [*keys, "part"]).drop("part")
        sought = found.drop("part")
    return narrowed(left.withColumnRenamed(col, "part"), sought).select(*keys, F.col("part").alias("middle"), "rows")


def usual_places(tows: DataFrame, min_tows: int = MIN_TOWS) -> DataFrame:
    """Median position of every station with at least ``min_tows`` tows in usable positions."""
    usable = tows.where(position_problem(F.col("latitude"), F.col("longitude")).isNull())
    axes = usable.select("station_id", F.explode(F.create_map(F.lit("lat"), "latitude", F.lit("lon"), "longitude")).alias("axis", "value"))
    middles = middle_values(axes, ["station_id", "axis"], "value").where(F.col("rows") >= min_tows)
    on = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("middle"))).alias(f"usual_{axis}")
    return middles.groupBy("station_id").agg(on("lat"), on("lon"))


def repaired_positions(larvae: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Every tow once, with its own position or, if that cannot be right, its station's usual place.

    ``source`` says which: ``own``, ``station``, or ``none`` if neither can be used.
    """
    tows = checkpointed(distinct_samples(larvae.select("sample_id", "station_id", "latitude", "longitude")))
    own, usual = (F.col("latitude"), F.col("longitude")), (F.col("usual_lat"), F.col("usual_lon"))
    near = usual[0].isNull() | (haversine_km(*own, *usual) <= reach_km)
    source = F.when(position_problem(*own).isNull() & near, "own").when(usual[0].isNotNull(), "station").otherwise("none")
    chosen = lambda mine, station: F.when(F.col("source") == "own", mine).when(F.col("source") == "station", station)
    return tows.join(usual_places(tows), "station_id", "left").withColumn("source", source).select(
        "sample_id", "station_id", chosen(own[0], usual[0]).alias("latitude"), chosen(own[1], usual[1]).alias("longitude"),
        "source", own[0].alias("old_latitude"), own[1].alias("old_longitude"))
