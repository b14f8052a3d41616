"""Jobs over larvae density as a field: map tiles, estimates between samples, trends and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgrid.operators import density, features
from driftgrid.session import output_dir
from driftgrid.sources.tables import read_table


def _signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.monthly_signal(read_table(spark, data_dir, "larvae_samples"))


def density_pyramid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map tiles of mean larvae and catch for every zoom level and period, written by cell size."""
    tiles = density.density_pyramid(read_table(spark, data_dir, "larvae_samples"), read_table(spark, data_dir, "catch_records"))
    path = f"{output_dir(spark, 'density_pyramid', out_dir)}/tiles"
    tiles.write.mode("overwrite").partitionBy("size").parquet(path)
    return spark.read.schema(tiles.schema).parquet(path).select(*tiles.columns)


def unsampled_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Larvae density of every cell and month, estimated from the cells around it, with the measured error."""
    return density.unsampled_density(_signal(spark, data_dir), features.monthly_outcome(read_table(spark, data_dir, "catch_records")))


def density_shifts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running sums that show when a cell's density leaves its usual level; the alarms are written as a list."""
    path = output_dir(spark, "density_shifts", out_dir)
    density.density_shifts(_signal(spark, data_dir)).write.mode("overwrite").parquet(f"{path}/series")
    stored = spark.read.parquet(f"{path}/series")
    stored.where("shift is not null").select("region_id", "month", "shift", "larvae_density").write.mode("overwrite").json(f"{path}/alarms")
    return stored


def density_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether larvae grow more or less abundant in each cell over the years."""
    return density.density_trends(_signal(spark, data_dir))
