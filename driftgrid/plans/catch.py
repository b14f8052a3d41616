"""Jobs over the catch: the larvae before each catch, fishing grounds, species caught together, usual catches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.functions.grid import cell_key, grid_round
from driftgrid.operators import asof, baskets, hotspots, ingest, quantiles
from driftgrid.session import output_dir
from driftgrid.sources.tables import read_table

READING_DAYS = 90


def _clean_catch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.catch_ingest(read_table(spark, data_dir, "catch_records"))[0]


def larvae_before_catch(spark: SparkSession, data_dir: str, max_days: int = READING_DAYS) -> DataFrame:
    """Every catch row with the newest larvae reading made in its cell shortly before."""
    cell = lambda lat, lon: {"lat_bin": grid_round(F.col(lat)), "lon_bin": grid_round(F.col(lon))}
    tows = ingest.larvae_ingest(read_table(spark, data_dir, "larvae_samples"))[0].where("larvae_count is not null")
    catches = _clean_catch(spark, data_dir).select("ship", "set", "species", "ts", "lat", "lon").withColumns(cell("lat", "lon"))
    found = asof.newest_before(catches, tows.withColumns(cell("latitude", "longitude")), max_days, ["sample_id", "larvae_count"], "sample_id")
    age = F.floor(asof.age_micros(F.col("ts"), F.col("reading.time")) / asof.DAY_MICROS).cast("int")
    return found.select("ship", "set", "species", "ts", cell_key(F.col("lat_bin"), F.col("lon_bin")).alias("region_id"), "reading.sample_id",
                        F.col("reading.time").alias("larvae_time"), "reading.larvae_count", age.alias("age_days"))


def catch_hotspots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hauls in places where hauls with a high catch lie close together; the places are written one per row."""
    hauls, spots = hotspots.hotspots(_clean_catch(spark, data_dir))
    spots.write.mode("overwrite").parquet(f"{output_dir(spark, 'catch_hotspots', out_dir)}/hotspots")
    return hauls


def species_caught_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species that are often in one haul, and how much likelier each becomes when the others are there."""
    counts = ingest.catch_count_cleaning(read_table(spark, data_dir, "catch_records"))
    return baskets.caught_together(baskets.baskets(counts))


def catch_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Low, middle and high catches of each species for every run of twelve months.

    One summary per species and month is stored, and all periods are answered
    from these. Summaries of new months can be added without the old rows.
    """
    path = f"{output_dir(spark, 'catch_quantiles', out_dir)}/summaries"
    quantiles.monthly_summaries(_clean_catch(spark, data_dir)).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    first, last = stored.agg(F.min("month"), F.max("month")).first()
    return quantiles.period_quantiles(stored, F.lit(first).cast("date"), F.lit(last).cast("date"))
