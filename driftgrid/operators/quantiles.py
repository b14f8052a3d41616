"""Catch quantiles for any run of months, from one mergeable summary per species and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.functions.dates import month_start
from driftgrid.functions.text import trim_ws

#: Size of a summary; the share of numbers below a quantile is then off by less than one in a hundred.
SKETCH_SIZE = 600
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def monthly_summaries(catch: DataFrame) -> DataFrame:
    """``species``, ``month``, ``n`` and the ``summary`` of its counts, from clean catch rows."""
    rows = catch.where("total_number is not null").select(F.lower(trim_ws(F.col("species"))).alias("species"), month_start(F.col("ts")).alias("month"), "total_number")
    return rows.groupBy("species", "month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("total_number", SKETCH_SIZE).alias("summary"))


def period_quantiles(summaries: DataFrame, first_end: F.Column, last_end: F.Column, months: int = 12) -> DataFrame:
    """Quantiles of every species over each run of ``months`` months that ends between two months.

    Each summary is handed to the periods that hold its month and merged there.
    """
    ends = F.sequence(F.greatest("month", first_end), F.least(F.add_months("month", months - 1), last_end), F.expr("interval 1 month"))
    merged = summaries.withColumn("end_month", F.explode(ends)).groupBy("species", "end_month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))
    return merged.select("species", "end_month", "n", *(F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(c) for c, q in QUANTILES.items()))
