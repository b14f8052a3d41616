"""Jobs over the raw observation tables: ingest, monthly series and cell features.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that keep their output also write it under the
shared job folder (see :mod:`driftgrid.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.functions.dates import month_start
from driftgrid.operators import features, ingest, positions, profiles
from driftgrid.session import output_dir
from driftgrid.sources.tables import read_catch_csv, read_table


def _larvae(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "larvae_samples")


def _catch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catch_records")


# Target rows per written file of the clean tow table.
ROWS_PER_FILE = 2_000_000


def larvae_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean tows partitioned by month, and quarantined tows with a reason.

    The clean table is replaced whole, so a rerun after a stop leaves the same
    table. A count per month (reading only the tow time) sizes the write:
    each month is split into enough hash slices of ``sample_id`` that no file
    exceeds about ``ROWS_PER_FILE`` rows, so a busy month is spread over
    several tasks and quiet months do not scatter tiny files.
    """
    larvae = _larvae(spark, data_dir)
    clean, quarantine = ingest.larvae_ingest(larvae)
    out = output_dir(spark, "larvae_ingest", out_dir)
    per_month = (larvae.groupBy(month_start(F.col("time")).alias("month")).count()
                 .select("month", F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(ROWS_PER_FILE))).alias("slices")))
    slices = clean.join(F.broadcast(per_month), "month", "left").withColumn(
        "_slice", F.pmod(F.xxhash64("sample_id"), F.coalesce(F.col("slices"), F.lit(1))))
    parts = max(1, per_month.agg(F.sum("slices")).first()[0] or 1)
    (slices.repartition(int(parts), "month", "_slice").drop("slices", "_slice")
     .write.mode("overwrite").partitionBy("month").parquet(f"{out}/samples"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/samples")
    return stored.select(*[F.col(c).cast("date") if c == "month" else F.col(c)
                           for c in ingest.LARVAE_CLEAN_COLUMNS])


def tow_position_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every tow with a position that can be right; tows left without one are listed apart."""
    repaired = positions.repaired_positions(_larvae(spark, data_dir))
    out = output_dir(spark, "tow_position_repair", out_dir)
    repaired.write.mode("overwrite").parquet(f"{out}/tows")
    stored = spark.read.schema(repaired.schema).parquet(f"{out}/tows")
    lost = stored.where("source = 'none'").select("sample_id", "station_id", "old_latitude", "old_longitude")
    lost.write.mode("overwrite").json(f"{out}/without_position")
    return stored


def catch_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed catch rows, quarantined rows and a count of each count status."""
    return _store_catch(_catch(spark, data_dir), output_dir(spark, "catch_ingest", out_dir))


def catch_sheets_from_csv(spark: SparkSession, sheets: str, out_dir: str | None = None) -> DataFrame:
    """The same from catch sheets as they are delivered: a folder of CSV files, one per cruise."""
    return _store_catch(read_catch_csv(spark, sheets), output_dir(spark, "catch_sheets_from_csv", out_dir))


def _store_catch(catch: DataFrame, out: str) -> DataFrame:
    spark = catch.sparkSession
    clean, quarantine = ingest.catch_ingest(catch)
    clean.write.mode("overwrite").parquet(f"{out}/catch")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/catch")
    stored.groupBy("count_status").count().write.mode("overwrite").json(f"{out}/count_report")
    return stored


def catch_count_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both count-cleaning rules for every distinct catch row."""
    return ingest.catch_count_cleaning(_catch(spark, data_dir))


def grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable tow with its month and its cell on both grids."""
    return features.grid_assign(_larvae(spark, data_dir))


def monthly_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean larvae count per rounded quarter-degree cell and UTC month."""
    return features.monthly_signal(_larvae(spark, data_dir))


def monthly_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean catch per species row for each rounded quarter-degree cell and UTC month."""
    return features.monthly_outcome(_catch(spark, data_dir))


def lagged_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly larvae density paired with the same cell's mean catch two months later."""
    return features.lagged_join(_larvae(spark, data_dir), _catch(spark, data_dir))


def latest_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent lagged pair of every quarter-degree cell."""
    return features.latest_per_cell(lagged_join(spark, data_dir))


def cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean larvae count and mean catch per floored half-degree cell."""
    return features.cell_means(_larvae(spark, data_dir), _catch(spark, data_dir))


def cell_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-degree training pairs: cells with both an all-time density and a mean catch."""
    return features.cell_join(_larvae(spark, data_dir), _catch(spark, data_dir))


def cell_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells seen in both the tows and the catches, on both grids."""
    return features.cell_overlap(_larvae(spark, data_dir), _catch(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest twenty months of the larvae and lag-shifted catch series."""
    return features.month_coverage(_larvae(spark, data_dir), _catch(spark, data_dir))


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-cell counts at each stage of both forecasting passes."""
    return features.coverage_counts(_larvae(spark, data_dir), _catch(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the observation and forecast tables."""
    names = ["larvae_samples", "catch_records", "forecast_records"]
    return features.null_profile({n: read_table(spark, data_dir, n) for n in names})


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch records per half-degree cell and exact scientific name."""
    return features.species_counts(_catch(spark, data_dir))


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most recorded species per half-degree cell."""
    return features.top_species(species_counts(spark, data_dir))


def species_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each half-degree cell's top species as one ordered list."""
    return features.species_lists(top_species(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two densest year-months per quarter-degree cell, with the fishing month."""
    return features.peak_months(monthly_signal(spark, data_dir))


def seasonal_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly half-degree density relative to the cell's maximum, with the fishing month."""
    return features.seasonal_score(_larvae(spark, data_dir))


def species_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months larvae run ahead of each species' catch, by correlation at several lags."""
    return profiles.lag_correlation(_larvae(spark, data_dir), _catch(spark, data_dir))
