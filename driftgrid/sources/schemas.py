"""Explicit schemas of every input table; files are never read with inference."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LARVAE_SAMPLES = _s(
    ("sample_id", LongType()), ("cruise", IntegerType()), ("station_id", StringType()),
    ("time", TimestampType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("larvae_count", DoubleType()), ("tow_type", StringType()), ("ingested_at", TimestampType()),
    ("notes", StringType()),
)

CATCH_RECORDS = _s(
    ("cruise", IntegerType()), ("ship", StringType()), ("date", StringType()), ("time_PDT", StringType()),
    ("datetime_UTC", TimestampType()), ("set", IntegerType()), ("Latitude", DoubleType()),
    ("Longitude", DoubleType()), ("state", StringType()), ("gearType", StringType()),
    ("itisTSN", LongType()), ("scientificName", StringType()), ("totalNumber", StringType()),
    ("totalWeightkg", StringType()),
)

FORECAST_RECORDS = _s(
    ("row_ord", LongType()), ("region_id", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("species", ArrayType(StringType())), ("fish_month_str", StringType()),
    ("seasonal_score", DoubleType()), ("yield", StringType()), ("confidence", DoubleType()),
    ("pred_prob_x", DoubleType()), ("pred_prob_y", DoubleType()),
)

ZONE_FORECAST = StructType([
    StructField("name", StringType()), StructField("yield", DoubleType()),
    StructField("confidence", DoubleType()), StructField("window_start", DateType()),
    StructField("window_end", DateType()), StructField("peak_month", StringType()),
    StructField("explanation", StringType()),
])

ZONES = _s(
    ("zone_id", StringType()), ("name", StringType()), ("region", StringType()), ("lat", DoubleType()),
    ("lon", DoubleType()), ("yield", DoubleType()), ("confidence", DoubleType()), ("summary", StringType()),
    ("species", ArrayType(ZONE_FORECAST)),
)

TRIP_REQUESTS = _s(
    ("request_id", LongType()), ("lat", DoubleType()), ("lon", DoubleType()), ("start_date", StringType()),
    ("end_date", StringType()), ("species_filter", ArrayType(StringType())), ("zone_id", StringType()),
)

INSIGHT_REQUESTS = _s(
    ("request_id", LongType()), ("location", StringType()), ("start_date", StringType()),
    ("end_date", StringType()),
)

SAVED_ITEM_EVENTS = _s(
    ("event_id", LongType()), ("user_id", LongType()), ("op", StringType()), ("added_at", LongType()),
    ("received_at", TimestampType()), ("zone_id", StringType()), ("zone_name", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("species", StringType()), ("yield", DoubleType()),
    ("confidence", DoubleType()), ("window_start", StringType()), ("window_end", StringType()),
    ("explanation", StringType()),
)

CHOSEN_TRIPS = _s(
    ("trip_id", LongType()), ("species", StringType()), ("trip_date", StringType()),
    ("confidence", IntegerType()), ("yield_level", StringType()), ("location", StringType()),
)

SPECIES_PROFILES = _s(
    ("sci", StringType()), ("common", StringType()), ("peak_month", IntegerType()),
    ("lat_pref", DoubleType()), ("lag_weeks", IntegerType()),
)

COAST_KNOTS = _s(("knot_ord", IntegerType()), ("lat", DoubleType()), ("lon", DoubleType()))

SPECIES_NAMES = _s(("name_id", LongType()), ("common", StringType()), ("sci", StringType()))

TABLES: dict[str, StructType] = {
    "larvae_samples": LARVAE_SAMPLES,
    "catch_records": CATCH_RECORDS,
    "forecast_records": FORECAST_RECORDS,
    "zones": ZONES,
    "trip_requests": TRIP_REQUESTS,
    "insight_requests": INSIGHT_REQUESTS,
    "saved_item_events": SAVED_ITEM_EVENTS,
    "chosen_trips": CHOSEN_TRIPS,
    "species_profiles": SPECIES_PROFILES,
    "coast_knots": COAST_KNOTS,
    "species_names": SPECIES_NAMES,
}
