"""As-of join: to every event, the newest reading made in its cell shortly before.

The search goes from coarse to fine. Readings are first reduced to the newest of
each cell and day, which Spark combines before it shuffles them. An event then
looks at the readings of its own day, and at the newest earlier day of its cell.
So no task sorts more than one day of a cell, or one row per day of it, however
often a station is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.functions.dates import utc_date

CELL = ["lat_bin", "lon_bin"]
DAY_MICROS = 86_400_000_000


def newest_before(events: DataFrame, readings: DataFrame, max_days: int, fields: list[str], order: str) -> DataFrame:
    """All columns of ``events`` with ``reading``, a struct of ``time`` and ``fields``, or NULL.

    Both sides have ``lat_bin`` and ``lon_bin``; events have ``ts``, readings
    ``time``. A reading counts if it was made before ``ts`` and at most
    ``max_days`` days of 24 hours before. Of readings of one time, the one with
    the greatest ``order`` (one of ``fields``) counts.
    """
    reading = F.struct(F.col("time"), F.col(order).alias("order"), F.struct("time", *fields).alias("value"))
    marked = readings.select(*CELL, utc_date(F.col("time")).alias("day"), reading.alias("reading"))
    newest = marked.groupBy(*CELL, "day").agg(F.max("reading").alias("of_day"))

    event = F.struct(*(events[c] for c in events.columns)).alias("event")
    asked = events.select(*CELL, utc_date(F.col("ts")).alias("day"), F.col("ts").alias("at"), event)
    # An event goes before the readings of its own time, which came too late for it.
    both = asked.withColumn("late", F.lit(0)).unionByName(
        marked.select(*CELL, "day", F.col("reading.time").alias("at"), F.lit(1).alias("late"), "reading"), allowMissingColumns=True)
    same_day = F.last("reading", ignorenulls=True).over(
        Window.partitionBy(*CELL, "day").orderBy("at", "late", "reading.order").rowsBetween(Window.unboundedPreceding, -1))
    today = both.withColumn("today", same_day).where("late = 0")

    days = asked.select(*CELL, "day").distinct().join(newest, [*CELL, "day"], "full")
    earlier = F.last("of_day", ignorenulls=True).over(Window.partitionBy(*CELL).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    found = today.join(days.select(*CELL, "day", earlier.alias("earlier")), [*CELL, "day"], "left")
    best = F.coalesce("today", "earlier")
    return found.select("event.*", F.when(age_micros(F.col("at"), best["time"]) <= max_days * DAY_MICROS, best["value"]).alias("reading"))


def age_micros(ts: Column, time: Column) -> Column:
    """Microseconds from ``time`` to ``ts``."""
    return F.unix_micros(ts) - F.unix_micros(time)
