"""Jobs for the coastal suitability map, location forecasts, bands and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.functions.dates import ISO_DATE_PATTERN
from driftgrid.functions.text import ical_escape
from driftgrid.operators import exports, profiles, saved, surface as sf
from driftgrid.session import output_dir
from driftgrid.sources import sinks
from driftgrid.sources.tables import read_table


def latitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coastal latitude band of each trip request position."""
    req = read_table(spark, data_dir, "trip_requests").where(F.col("lat").isNotNull())
    return req.select("request_id", sf.latitude_band(F.col("lat")).alias("band"))


def interpolate_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coastline longitude at each trip request's latitude."""
    req = read_table(spark, data_dir, "trip_requests").where(F.col("lat").isNotNull()).select("request_id", "lat")
    return sf.with_coast_lon(req, read_table(spark, data_dir, "coast_knots")).select("request_id", "coast_lon")


def coastal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offshore grid points along the coast for every month."""
    return sf.coastal_grid(spark, read_table(spark, data_dir, "coast_knots"))


def suitability_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly suitability and best species of each coastal grid point."""
    grid = coastal_grid(spark, data_dir)
    return sf.suitability_surface(grid, read_table(spark, data_dir, "species_profiles"))


def tile_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One GeoJSON FeatureCollection per month, each written to its own file."""
    docs = exports.geojson_by_month(suitability_surface(spark, data_dir))
    out = output_dir(spark, "tile_geojson", out_dir)
    sinks.write_documents(docs, f"{out}/geojson", "month", "document")
    return docs


def location_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip request, profiled species ranked by estimated catch weight."""
    return _location_forecast(spark, data_dir).select(*sf.LOCATION_FORECAST_COLUMNS)


def location_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location forecast in words: larvae signal, how long ago it was seen, season."""
    return sf.location_explanations(_location_forecast(spark, data_dir))


def _location_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.location_forecast(read_table(spark, data_dir, "trip_requests"),
                                read_table(spark, data_dir, "species_profiles"),
                                read_table(spark, data_dir, "coast_knots"))


def species_profiles_from_catch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Peak month and preferred latitude of each caught species, and the suitability surface they give."""
    found = profiles.profiles_from_catch(read_table(spark, data_dir, "catch_records"), read_table(spark, data_dir, "species_names"))
    out = output_dir(spark, "species_profiles_from_catch", out_dir)
    found.write.mode("overwrite").parquet(f"{out}/profiles")
    stored = spark.read.schema(found.schema).parquet(f"{out}/profiles")
    sf.suitability_surface(coastal_grid(spark, data_dir), stored).write.mode("overwrite").parquet(f"{out}/surface")
    return stored


def day_events_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A 06:00–10:00 UTC event per chosen trip, one calendar file each; trips with
    an unparsable date are reported instead."""
    trips = read_table(spark, data_dir, "chosen_trips")
    d = F.when(F.col("trip_date").rlike(ISO_DATE_PATTERN), F.try_to_date(F.col("trip_date"), "yyyy-MM-dd"))
    dated = trips.withColumn("_d", d)
    loc = ical_escape(F.col("location"))
    events = (dated.where(F.col("_d").isNotNull())
              .select("trip_id",
                      F.make_timestamp(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.lit(6), F.lit(0),
                                       F.lit(0), F.lit("UTC")).alias("starts_at"),
                      F.make_timestamp(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.lit(10), F.lit(0),
                                       F.lit(0), F.lit("UTC")).alias("ends_at"),
                      loc.alias("location_text"),
                      exports.day_event(F.col("_d"), F.col("species"), F.col("yield_level"), F.col("confidence"),
                                        loc).alias("event")))
    out = output_dir(spark, "day_events_calendar", out_dir)
    docs = events.select("trip_id", exports.calendar(F.array("event")).alias("document"))
    sinks.write_documents(docs, f"{out}/ics", "trip_id", "document")
    (dated.where(F.col("_d").isNull()).select("trip_id", "trip_date")
     .write.mode("overwrite").parquet(f"{out}/unparsable"))
    return events


def saved_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay saved-item events into each user's final list and replace the table."""
    items = saved.saved_items(read_table(spark, data_dir, "saved_item_events"))
    out = output_dir(spark, "saved_items", out_dir)
    items.write.mode("overwrite").parquet(f"{out}/items")
    return spark.read.schema(saved.SAVED_ITEMS_SCHEMA).parquet(f"{out}/items")
