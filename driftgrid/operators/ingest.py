"""Cleaning of the raw observation and forecast tables.

Each raw table has copies of the same row (repeated deliveries). Copies are
identical, so a copy is removed by its natural key: ``sample_id`` for tows and
``(ship, set, scientificName)`` for catch rows. Removing copies hash-partitions
on that key, which spreads a hot station or taxon evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from driftgrid.functions.dates import month_start
from driftgrid.functions.text import nan_to_null, parse_decimal, trim_ws

CATCH_KEY = ["ship", "set", "scientificName"]


def distinct_samples(larvae: DataFrame) -> DataFrame:
    """Each ``sample_id`` once."""
    return larvae.dropDuplicates(["sample_id"])


def located_samples(larvae: DataFrame) -> DataFrame:
    """Distinct tows with both coordinates present (no range check).

    The coordinate test runs before removing copies, so it reaches the scan.
    """
    return distinct_samples(larvae.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def distinct_catch(catch: DataFrame) -> DataFrame:
    """Each catch row once."""
    return catch.dropDuplicates(CATCH_KEY)


def located_catch(catch: DataFrame) -> DataFrame:
    """Distinct catch rows with both coordinates present."""
    return distinct_catch(catch.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()))


def position_problem(lat: Column, lon: Column) -> Column:
    """Why a position is unusable: ``missing``, ``out_of_range`` or ``zero``; NULL if usable."""
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when((F.abs(lat) > 90) | (F.abs(lon) > 180) | F.isnan(lat) | F.isnan(lon), F.lit("out_of_range"))
            .when((lat == 0) & (lon == 0), F.lit("zero")))


LARVAE_CLEAN_COLUMNS = ["sample_id", "cruise", "station_id", "time", "month", "latitude", "longitude",
                        "larvae_count", "tow_type", "ingested_at"]


def larvae_ingest(larvae: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tows into clean samples and quarantined rows.

    Clean: one row per ``sample_id`` with a usable position, NaN counts as NULL
    and the UTC month of the tow. Quarantine: the other distinct tows with a
    ``reason``.
    """
    tagged = (distinct_samples(larvae)
              .withColumn("reason", position_problem(F.col("latitude"), F.col("longitude"))))
    clean = (tagged.where(F.col("reason").isNull())
             .withColumn("larvae_count", nan_to_null(F.col("larvae_count")))
             .withColumn("month", month_start(F.col("time")))
             .select(*LARVAE_CLEAN_COLUMNS))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


CATCH_CLEAN_COLUMNS = ["ship", "set", "species", "cruise", "ts", "lat", "lon", "state", "itis_tsn",
                       "total_raw", "total_number", "total_weight_kg", "count_status"]


def count_status(raw: Column, parsed: Column) -> Column:
    """``ok`` for a parsed count, ``missing`` for NA or empty text, else ``invalid``."""
    t = trim_ws(raw)
    return (F.when(parsed.isNotNull(), F.lit("ok"))
            .when(raw.isNull() | (t == "") | (t == "NA"), F.lit("missing"))
            .otherwise(F.lit("invalid")))


def catch_ingest(catch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split catch rows into typed clean rows and quarantined rows.

    Clean rows have both coordinates and a UTC time; counts and weights are
    parsed leniently and each count gets a status.
    """
    lat, lon, ts = F.col("Latitude"), F.col("Longitude"), F.col("datetime_UTC")
    reason = (F.when(lat.isNull() | lon.isNull(), F.lit("missing_position"))
              .when(ts.isNull(), F.lit("missing_time")))
    tagged = distinct_catch(catch).withColumn("reason", reason)
    number = parse_decimal(F.col("totalNumber"))
    clean = (tagged.where(F.col("reason").isNull())
             .select("ship", "set", F.col("scientificName").alias("species"), "cruise",
                     ts.alias("ts"), lat.alias("lat"), lon.alias("lon"), "state",
                     F.col("itisTSN").alias("itis_tsn"), F.col("totalNumber").alias("total_raw"),
                     number.alias("total_number"),
                     parse_decimal(F.col("totalWeightkg")).alias("total_weight_kg"),
                     count_status(F.col("totalNumber"), number).alias("count_status")))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def catch_count_cleaning(catch: DataFrame) -> DataFrame:
    """Both count-cleaning rules side by side for every distinct catch row.

    ``lenient`` parses any decimal text; ``sentinel`` treats exactly ``NA`` as
    missing and otherwise agrees with ``lenient``; ``sentinel_error`` marks text
    a strict cast would reject.
    """
    raw = F.col("totalNumber")
    lenient = parse_decimal(raw)
    return (distinct_catch(catch)
            .select("ship", "set", "scientificName", raw.alias("total_raw"), lenient.alias("lenient"),
                    F.when(raw == "NA", F.lit(None).cast("double")).otherwise(lenient).alias("sentinel"),
                    (raw.isNotNull() & (raw != "NA") & lenient.isNull()).alias("sentinel_error")))


FORECAST_COLUMNS = ["row_ord", "region_id", "lat", "lon", "species", "fish_month_str", "seasonal_score",
                    "yield", "confidence", "pred"]


def typed_forecasts(records: DataFrame) -> DataFrame:
    """Stored forecast records in the form the planner reads.

    Records without both coordinates are skipped. Missing confidence and
    seasonal score become 0, a missing species list becomes empty, and
    ``pred`` takes the newest stored probability, else the confidence.
    """
    conf = F.coalesce(F.col("confidence"), F.lit(0.0))
    return (records.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("row_ord", "region_id", "lat", "lon",
                    F.coalesce(F.col("species"), F.array().cast(ArrayType(StringType()))).alias("species"),
                    "fish_month_str",
                    F.coalesce(F.col("seasonal_score"), F.lit(0.0)).alias("seasonal_score"),
                    "yield", conf.alias("confidence"),
                    F.coalesce(F.col("pred_prob_y"), F.col("pred_prob_x"), conf).alias("pred")))
