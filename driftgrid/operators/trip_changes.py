"""What new forecasts mean for trips that users have saved, and a notice for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.operators.profiles import species_key

CHANGED = ("better", "worse", "gone")


def trip_changes(items: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each saved item beside the newest forecast for its zone and species.

    ``forecasts`` has a row per zone and ``species_key``. Several scientific names can
    share one common name; the forecast that promises most then counts. Names are compared
    without case and padding. ``status`` is NULL where either side has no expected yield.
    """
    expected = F.col("yield") * F.col("confidence")
    now = forecasts.withColumn("expected_now", expected).withColumn("name_key", species_key(F.col("name")))
    order = F.struct(F.col("expected_now").isNull(), -F.col("expected_now"), "species_key")
    chosen = F.struct("expected_now", "peak_month", "window_start", "window_end")
    best = now.groupBy("zone_id", "name_key").agg(F.min_by(chosen, order).alias("new"))
    saved = items.withColumn("expected_then", expected).withColumn("name_key", species_key(F.col("species")))
    then, new = F.col("expected_then"), F.col("new.expected_now")
    status = F.when(F.col("new").isNull(), "gone").when(new > then, "better").when(new < then, "worse").when(new == then, "same")
    return saved.join(best, ["zone_id", "name_key"], "left").select(
        "user_id", "position", "zone_id", "species", "expected_then", "new.expected_now", status.alias("status"),
        "new.peak_month", "new.window_start", "new.window_end")


def notices(changes: DataFrame) -> DataFrame:
    """One notice per user with changed items, a line for each in list order; a saved list is short."""
    percent = lambda c: F.coalesce(F.format_string("%.0f%%", 100 * F.col(c)), F.lit("unknown"))
    trip = F.concat(F.coalesce("species", F.lit("Unnamed species")), F.lit(" in zone "), F.coalesce("zone_id", F.lit("unknown")))
    line = F.when(F.col("status") == "gone", F.concat(trip, F.lit(": no longer forecast"))).otherwise(
        F.concat(trip, F.lit(": "), "status", F.lit(", expected yield "), percent("expected_then"), F.lit(" before, "), percent("expected_now"),
                 F.lit(" now, best in "), F.coalesce("peak_month", F.lit("an unknown month"))))
    lines = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    return (changes.where(F.col("status").isin(*CHANGED)).groupBy("user_id")
            .agg(F.count("*").alias("changed"), F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("notice")))
