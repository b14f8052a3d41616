"""How good forecasts were: calibration by confidence band and yearly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def with_bands(rows: DataFrame) -> DataFrame:
    """Adds ``band``, the tenth that holds ``confidence``: 0 for [0, 0.1) up to 9 for [0.9, 1]."""
    edges = F.array(*[F.lit(e) for e in BAND_EDGES])
    return rows.withColumn("band", F.size(F.filter(edges, lambda e: e <= F.col("confidence"))))


def calibration(rows: DataFrame) -> DataFrame:
    """Per band: number of rows, mean confidence, and the share where a high catch followed."""
    return rows.groupBy("band").agg(F.count("*").alias("band_rows"), F.avg("confidence").alias("band_confidence"),
                                    F.avg("high_catch").alias("band_observed"))


def yearly_scores(rows: DataFrame) -> DataFrame:
    """Per ``year``: Brier score, and the area under the ROC curve (NULL if a year has one class only).

    Rows are counted per distinct probability first. A forest on one feature gives
    few of them, never more than it has bins, so the running sums stay short.
    """
    error = F.col("probability") - F.col("high_catch")
    steps = rows.groupBy("year", "probability").agg(
        F.sum("high_catch").alias("high"), F.sum(1 - F.col("high_catch")).alias("low"), F.sum(error * error).alias("error"))
    below = F.sum("low").over(Window.partitionBy("year").orderBy("probability")) - F.col("low")
    sums = steps.withColumn("won", F.col("high") * (below + F.col("low") / 2)).groupBy("year").agg(
        *[F.sum(c).alias(c) for c in ("high", "low", "error", "won")])
    return sums.select("year", (F.col("high") + F.col("low")).alias("pairs"),
                       (F.col("error") / (F.col("high") + F.col("low"))).alias("brier"),
                       F.try_divide(F.col("won"), F.col("high") * F.col("low")).alias("auc"))
