"""What the catches say about each species: its season, its latitude, and how far larvae run ahead.

Scientific names that differ only in case or surrounding white space are one
species. Rows are first added up per species, spelling and month, so a species
that makes up a large part of the catch costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.functions.dates import month_start, utc_date
from driftgrid.functions.grid import cell_key, grid_bin
from driftgrid.functions.text import parse_decimal, trim_ws
from driftgrid.operators.features import monthly_signal
from driftgrid.operators.ingest import distinct_catch, located_catch
from driftgrid.session import checkpointed

MAX_LAG_MONTHS = 6
# Correlations closer than this many decimals are ties, whatever order sums were taken in.
TIE_DECIMALS = 12


def species_key(name: Column) -> Column:
    return F.lower(trim_ws(name))


def usual_names(names: DataFrame) -> DataFrame:
    """``species_key`` and the common name in its first row, by ``name_id``."""
    named = names.where((trim_ws(F.col("common")) != "") & (trim_ws(F.col("sci")) != ""))
    return named.groupBy(species_key(F.col("sci")).alias("species_key")).agg(F.min_by("common", "name_id").alias("common"))


def profiles_from_catch(catch: DataFrame, names: DataFrame) -> DataFrame:
    """Peak month and preferred latitude of every species that was ever caught.

    The peak is the calendar month with the highest mean count per catch row
    (ties: the earlier month), the latitude is the mean weighted by count.
    Unreadable and negative counts are left out.
    """
    count = parse_decimal(F.col("totalNumber"))
    usable = catch.where(F.col("Latitude").isNotNull() & ~F.isnan("Latitude") & F.col("datetime_UTC").isNotNull()
                         & F.col("scientificName").isNotNull())
    rows = distinct_catch(usable).select(
        species_key(F.col("scientificName")).alias("species_key"), trim_ws(F.col("scientificName")).alias("spelling"),
        F.month(utc_date(F.col("datetime_UTC"))).alias("month"), "Latitude", F.when(count >= 0, count).alias("count"))
    sums = checkpointed(rows.groupBy("species_key", "spelling", "month").agg(
        F.count("*").alias("rows"), F.count("count").alias("counted"), F.sum("count").alias("total"),
        F.sum(F.col("count") * F.col("Latitude")).alias("weighted")))
    spelling = (sums.groupBy("species_key", "spelling").agg(F.sum("rows").alias("rows"))
                .groupBy("species_key").agg(F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("sci")))
    months = sums.groupBy("species_key", "month").agg(
        F.sum("total").alias("total"), F.sum("weighted").alias("weighted"),
        F.try_divide(F.sum("total"), F.sum("counted")).alias("mean"))
    season = (months.groupBy("species_key")
              .agg(F.min_by("month", F.when(F.col("mean").isNotNull(), F.struct(-F.col("mean"), F.col("month")))).alias("peak_month"),
                   F.sum("weighted").alias("weighted"), F.sum("total").alias("total"))
              .where(F.col("total") > 0))
    return (season.join(spelling, "species_key").join(usual_names(names), "species_key", "left")
            .select("sci", F.coalesce("common", "sci").alias("common"), F.col("peak_month").cast("int").alias("peak_month"),
                    (F.col("weighted") / F.col("total")).alias("lat_pref")))


def lag_correlation(larvae: DataFrame, catch: DataFrame, max_lag: int = MAX_LAG_MONTHS) -> DataFrame:
    """Correlation of a cell's larvae density with each species' catch there 0 to ``max_lag`` months later.

    NULL where fewer than three pairs exist or one side never varies. ``best``
    marks each species' lag with the greatest correlation (ties: the shorter).
    """
    signal = monthly_signal(larvae).where(F.col("larvae_density").isNotNull()).select("region_id", "month", "larvae_density")
    rows = located_catch(catch.where(F.col("datetime_UTC").isNotNull() & F.col("scientificName").isNotNull()))
    cell = cell_key(grid_bin(F.col("Latitude"), "round"), grid_bin(F.col("Longitude"), "round"))
    caught = (rows.groupBy(species_key(F.col("scientificName")).alias("species"), cell.alias("region_id"),
                           month_start(F.col("datetime_UTC")).alias("caught"))
              .agg(F.avg(parse_decimal(F.col("totalNumber"))).alias("catch_avg")).where(F.col("catch_avg").isNotNull()))
    lagged = (caught.withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
              .withColumn("month", F.add_months("caught", -F.col("lag_months"))))
    sides = ("larvae_density", "catch_avg")
    varies = (F.max(sides[0]) > F.min(sides[0])) & (F.max(sides[1]) > F.min(sides[1]))
    pearson = F.try_divide(F.covar_pop(*sides), F.stddev_pop(sides[0]) * F.stddev_pop(sides[1]))
    found = (lagged.join(signal, ["region_id", "month"]).groupBy("species", "lag_months")
             .agg(F.count("*").alias("pairs"),
                  F.when((F.count("*") >= 3) & varies, pearson).alias("correlation")))
    order = Window.partitionBy("species").orderBy(F.desc_nulls_last(F.round("correlation", TIE_DECIMALS)), "lag_months")
    return found.select("species", "lag_months", "pairs", "correlation",
                        (F.col("correlation").isNotNull() & (F.row_number().over(order) == 1)).alias("best"))
