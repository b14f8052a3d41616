"""Weight of a species' haul, learned from the larvae two months earlier, species, season and place."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgrid.operators.profiles import species_key

LAG_MONTHS = 2
TEST_MONTHS = 12
KEY = ["region_id", "month", "species"]
FEATURES = ["density", "season_x", "season_y", "lat_bin", "lon_bin", "usual"]


def observations(catch: DataFrame, signal: DataFrame) -> DataFrame:
    """Mean weight per cell, month and species beside the larvae density ``LAG_MONTHS`` earlier.

    ``catch`` has clean rows with ``lat_bin``, ``lon_bin`` and ``month``; ``signal`` is the monthly series.
    """
    weights = (catch.where(F.col("total_weight_kg").isNotNull()).groupBy("lat_bin", "lon_bin", "month", species_key(F.col("species")).alias("species"))
               .agg(F.avg("total_weight_kg").alias("weight_kg")))
    larvae = (signal.where(F.col("larvae_density").isNotNull())
              .select("region_id", "lat_bin", "lon_bin", F.add_months("month", LAG_MONTHS).alias("month"), "larvae_density"))
    return weights.join(larvae, ["lat_bin", "lon_bin", "month"])


class WeightModel:
    """Random forest on the logarithm of the weight.

    A species enters as its usual weight, so any number of species fits in one
    feature; one that the model has not seen counts as an average species. Sums of doubles
    depend on the order of addition, which differs between runs. So logarithms are
    rounded to multiples of 1/1024: their sums are exact in any order, and a seed gives
    the same forest every time.
    """

    def __init__(self, seed: int = 17, num_trees: int = 40, max_depth: int = 10, rows_per_partition: int = 20_000):
        self.params = dict(seed=seed, numTrees=num_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, featureSubsetStrategy="all")
        self.rows_per_partition = rows_per_partition
        self.forest: PipelineModel | None = None

    @staticmethod
    def _log(weight: Column) -> Column:
        return F.round(F.log1p(F.greatest(weight, F.lit(0.0))) * 1024) / 1024

    def _with_features(self, rows: DataFrame, month: str) -> DataFrame:
        angle = F.month(month) * F.lit(2 * math.pi / 12)
        usual = F.coalesce("usual", F.lit(self.average))
        return (rows.join(self.usual, "species", "left").withColumn("usual", F.round(usual, 6))
                .withColumns({"density": F.round("larvae_density", 6), "season_x": F.round(F.cos(angle), 6), "season_y": F.round(F.sin(angle), 6)}))

    def fit(self, rows: DataFrame) -> WeightModel:
        """Learn from rows with ``KEY``, position, ``larvae_density`` and ``weight_kg``; there must be some."""
        logged = rows.withColumn("label", self._log(F.col("weight_kg")))
        self.usual = logged.groupBy("species").agg(F.avg("label").alias("usual"))
        total = logged.agg(F.count("*"), F.avg("label")).first()
        self.average = total[1]
        dealt = self._with_features(logged, "month").repartition(1 + total[0] // self.rows_per_partition, *KEY).sortWithinPartitions(*KEY)
        forest = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="log_weight", **self.params)
        self.forest = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(dealt)
        return self

    def predict(self, rows: DataFrame, month: str = "month") -> DataFrame:
        """``rows`` with ``predicted``, the weight in kilograms for the month in column ``month``."""
        found = self.forest.transform(self._with_features(rows, month))
        return found.select(*[F.col(c) for c in rows.columns], F.expm1("log_weight").alias("predicted"))


def tested_species(seen: DataFrame, model: WeightModel) -> DataFrame:
    """Per species, the error of forecasts for the last ``TEST_MONTHS`` months made from earlier ones only.

    ``plain_error`` is that of expecting the species' mean earlier weight. Species
    without earlier observations, or without later ones, have no row.
    """
    last = seen.agg(F.max("month")).first()[0]
    if last is None:
        return _no_tests(seen)
    start = F.add_months(F.lit(last), -TEST_MONTHS)
    earlier, later = seen.where(F.col("month") <= start), seen.where(F.col("month") > start)
    if earlier.isEmpty():
        return _no_tests(seen)
    means = earlier.groupBy("species").agg(F.avg("weight_kg").alias("mean"))
    error = lambda c: F.round(F.avg(F.abs(F.col(c) - F.col("weight_kg"))), 9)
    return (model.fit(earlier).predict(later).join(means, "species").groupBy("species")
            .agg(F.count("*").alias("tested"), error("predicted").alias("error"), error("mean").alias("plain_error")))


def _no_tests(seen: DataFrame) -> DataFrame:
    none = F.lit(None).cast("double")
    return seen.limit(0).select("species", F.lit(0).cast("long").alias("tested"), none.alias("error"), none.alias("plain_error"))


def weight_forecast(seen: DataFrame, upcoming: DataFrame, **settings: int) -> DataFrame:
    """Expected weight of each species known in a cell, for every coming fishing month of the cell.

    ``upcoming`` has ``region_id``, ``lat_bin``, ``lon_bin``, ``month``, ``fish_month`` and ``larvae_density``.
    Without any observation there are no rows.
    """
    known = seen.select("region_id", "species").distinct()
    wanted = upcoming.select("region_id", "lat_bin", "lon_bin", "month", "fish_month", "larvae_density").join(known, "region_id")
    if seen.isEmpty():
        predicted = wanted.withColumn("predicted", F.lit(None).cast("double"))
    else:
        predicted = WeightModel(**settings).fit(seen).predict(wanted, "fish_month")
    tests = tested_species(seen, WeightModel(**settings))
    return predicted.join(tests, "species", "left").select(
        "region_id", "month", "fish_month", "species", F.col("predicted").alias("weight_kg"),
        F.coalesce("tested", F.lit(0).cast("long")).alias("tested"), "error", "plain_error")
