"""Larvae density as a field: map tiles for all zoom levels, estimates between samples, trends and shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.functions.dates import month_start
from driftgrid.functions.grid import grid_floor
from driftgrid.functions.text import nan_to_null, parse_decimal
from driftgrid.operators.ingest import located_catch, located_samples
from driftgrid.operators.spatial import radius_pairs
from driftgrid.session import checkpointed

ZOOM_SIZES = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
NEIGHBOUR_KM = 100.0
#: Months a cell needs before shifts are sought, the drift that is let pass, and the sum that raises an alarm.
SHIFT_MONTHS, SLACK, ALARM = 24, 0.5, 4.0


def density_pyramid(larvae: DataFrame, catch: DataFrame, sizes: tuple[float, ...] = ZOOM_SIZES) -> DataFrame:
    """Mean larvae and catch per cell of every size, by month, by year and overall.

    Raw rows are read once and summed by smallest cell and month. Cells of each
    size nest in those of the next, so all other tiles are sums of these sums.
    """

    def base(df: DataFrame, lat: str, lon: str, time: str, value: Column, total: str, counted: str, rows: str) -> DataFrame:
        keys = [grid_floor(F.col(lat), sizes[0]).alias("lat"), grid_floor(F.col(lon), sizes[0]).alias("lon"), month_start(F.col(time)).alias("month")]
        return df.groupBy(*keys).agg(F.sum(value).alias(total), F.count(value).alias(counted), F.count("*").alias(rows))

    tows = base(located_samples(larvae), "latitude", "longitude", "time", nan_to_null(F.col("larvae_count")), "larvae", "n_larvae", "n_samples")
    hauls = located_catch(catch.where(F.col("datetime_UTC").isNotNull()))
    hauls = base(hauls, "Latitude", "Longitude", "datetime_UTC", parse_decimal(F.col("totalNumber")), "caught", "n_caught", "n_records")
    cells = tows.unionByName(hauls, allowMissingColumns=True)
    month = F.col("month")
    periods = F.array(*(F.struct(F.lit(p).alias("period"), s.cast("date").alias("period_start")) for p, s in (("month", month), ("year", F.trunc(month, "year")), ("all", F.lit(None)))))
    tiles = cells.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).withColumn("p", F.explode(periods))
    snap = lambda c: (F.floor(F.col(c) / F.col("size")) * F.col("size") + F.lit(0.0)).alias(f"{c}_bin")
    sums = [F.sum(c).alias(c) for c in ("larvae", "n_larvae", "caught", "n_caught", "n_samples", "n_records")]
    tiles = tiles.groupBy("size", snap("lat"), snap("lon"), "p.period", "p.period_start").agg(*sums)
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    rows = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return tiles.select("size", "lat_bin", "lon_bin", "period", "period_start", mean("larvae", "n_larvae").alias("larvae_density"), rows("n_samples"),
                        mean("caught", "n_caught").alias("catch_avg"), rows("n_records"))


def unsampled_density(signal: DataFrame, outcome: DataFrame, reach_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each cell's density in each month beside an estimate from the cells around it.

    Neighbours are weighted by the inverse square of their distance. Distances
    depend on the cells only and are found once for all months. ``error`` is
    the month's mean absolute error over the cells that have a density.
    """
    cell = ["region_id", "lat_bin", "lon_bin"]
    cells = signal.select(*cell).unionByName(outcome.select(*cell)).distinct()
    cells = checkpointed(cells.where((F.abs("lat_bin") <= 90) & (F.abs("lon_bin") <= 180)))
    known = checkpointed(signal.select("region_id", "month", "larvae_density"))
    months = known.select("month").distinct()
    sides = [cells.select(F.col("region_id").alias(s), F.col("lat_bin").alias(f"{s}_lat"), F.col("lon_bin").alias(f"{s}_lon")) for s in ("q", "t")]
    near = radius_pairs(*sides, reach_km).where("q <> t").select("q", "t", (1 / F.pow("distance_km", 2)).alias("weight"))
    dense = known.where("larvae_density is not null")
    around = near.join(dense.withColumnRenamed("region_id", "t"), "t").groupBy(F.col("q").alias("region_id"), "month").agg(
        F.count("*").alias("neighbours"), (F.sum(F.col("weight") * F.col("larvae_density")) / F.sum("weight")).alias("estimate"))
    # Months are bounded by the calendar, so every cell can be given all of them.
    grid = cells.select("region_id").join(F.broadcast(months.agg(F.collect_set("month").alias("months")))).select("region_id", F.explode("months").alias("month"))
    rows = checkpointed(grid.join(known, ["region_id", "month"], "left").join(around, ["region_id", "month"], "left"))
    errors = rows.groupBy("month").agg(F.avg(F.abs(F.col("estimate") - F.col("larvae_density"))).alias("error"))
    return rows.join(F.broadcast(errors), "month").select("region_id", "month", "larvae_density", F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"), "estimate", "error")


def density_shifts(signal: DataFrame) -> DataFrame:
    """Months in which a cell's density has shifted lastingly from what its season lets expect.

    Two running sums gather how far the density lies above and below its usual
    level for the calendar month. A sum that exceeds ``ALARM`` marks a shift and
    starts anew. A cell's series has a row per month at most, so it is folded
    within its row.
    """
    per_cell, season = Window.partitionBy("region_id"), Window.partitionBy("region_id", F.month("month"))
    x = F.log1p(F.greatest("larvae_density", F.lit(0.0)))
    rows = signal.where("larvae_density is not null").withColumn("n", F.count("*").over(per_cell)).where(F.col("n") >= SHIFT_MONTHS)
    rows = rows.withColumn("x", x).withColumn("r", F.col("x") - F.avg("x").over(season))
    spread = F.sqrt(F.avg(F.col("r") * F.col("r")).over(per_cell))
    rows = rows.withColumn("spread", spread).withColumn("z", F.when(F.col("spread") < 1e-6, 0.0).otherwise(F.col("r") / F.col("spread")))
    series = rows.groupBy("region_id").agg(F.array_sort(F.collect_list(F.struct("month", "larvae_density", "z"))).alias("series"))

    def step(past: Column, now: Column) -> Column:
        last = F.element_at(past, -1)
        kept = lambda c: F.when(last["shift"].isNull(), last[c]).otherwise(0.0)
        up, down = F.greatest(F.lit(0.0), kept("up") + now["z"] - SLACK), F.greatest(F.lit(0.0), kept("down") - now["z"] - SLACK)
        shift = F.when(up > ALARM, "up").when(down > ALARM, "down")
        return F.concat(past, F.array(F.struct(now["month"].alias("month"), now["larvae_density"].alias("larvae_density"), now["z"].alias("z"), up.alias("up"), down.alias("down"), shift.alias("shift"))))

    kind = "array<struct<month: date, larvae_density: double, z: double, up: double, down: double, shift: string>>"
    start = F.array(F.struct(F.lit(None).alias("month"), F.lit(None).alias("larvae_density"), F.lit(0.0).alias("z"), F.lit(0.0).alias("up"), F.lit(0.0).alias("down"), F.lit(None).alias("shift"))).cast(kind)
    folded = series.select("region_id", F.inline(F.aggregate("series", start, step)))
    return folded.where("month is not null")


def _normal_tail(z: Column) -> Column:
    """Two-sided probability of ``z`` under the standard normal distribution, within 2e-7.

    The polynomial is the customary rational approximation of the error function.
    """
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-x * x)


def density_trends(signal: DataFrame) -> DataFrame:
    """Slope and direction of each cell's density over the years, by ranks within calendar months.

    Only densities of the same calendar month are compared, so seasons do not
    matter, and the median of slopes and the signs of changes bound what one
    outlier can do. A cell has one density per month, so its pairs are few.
    """
    series = signal.where("larvae_density is not null").select("region_id", F.month("month").alias("season"), F.year("month").alias("year"), F.round("larvae_density", 6).alias("d"))
    series = checkpointed(series)
    later = series.select("region_id", "season", F.col("year").alias("year_b"), F.col("d").alias("d_b"))
    pairs = series.join(later, ["region_id", "season"]).where("year < year_b")
    rise = F.col("d_b") - F.col("d")
    per_cell = pairs.groupBy("region_id").agg(
        F.count("*").alias("pairs"), F.median(rise / (F.col("year_b") - F.col("year"))).alias("slope"), F.sum(F.signum(rise)).cast("long").alias("s"))
    ties = series.groupBy("region_id", "season", "d").agg(F.count("*").alias("t"))
    spread = lambda n: F.col(n) * (F.col(n) - 1) * (2 * F.col(n) + 5)
    months = ties.groupBy("region_id", "season").agg(F.sum("t").alias("n"), F.sum(spread("t")).alias("tied"))
    variance = months.groupBy("region_id").agg((F.sum(spread("n") - F.col("tied")) / 18).alias("v"))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("v"))
    tested = per_cell.join(variance, "region_id").withColumn("z", z).withColumn("p_value", _normal_tail(F.col("z")))
    trend = F.when((F.col("p_value") < 0.05) & (F.col("s") > 0), "up").when((F.col("p_value") < 0.05) & (F.col("s") < 0), "down").otherwise("none")
    return tested.select("region_id", "pairs", "slope", "s", "z", "p_value", trend.alias("trend"))
