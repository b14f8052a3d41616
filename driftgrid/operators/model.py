"""Median labels and the high-catch classifier.

The label is 1 when a catch is strictly above the median of all training
pairs. The classifier is an MLlib random forest on larvae density alone.
Pipelines take a *scorer* so that the forest can be swapped for a
deterministic min-max scorer when checking the rest of a job.
"""

from __future__ import annotations

from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.session import checkpointed


def exact_median(df: DataFrame, col: str) -> Column:
    """Exact median of ``col`` (mean of the two middle values for an even count).

    Distinct values and their counts are dealt out in ranges. The ranges' totals
    say which of them holds the middle, and only that range is ranked.
    """
    v = F.col(col)
    counts = df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v)).groupBy("v").agg(F.count("*").alias("n"))
    ranged = checkpointed(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("n"), F.min("v").alias("least")).orderBy("least").collect()
    total = sum(r["n"] for r in sizes)
    if not total:
        return F.lit(None).cast("double")
    upto = Window.partitionBy("part").orderBy("v")
    middle, before = {}, 0
    for r in sizes:
        for k in {(total - 1) // 2, total // 2}:
            if before <= k < before + r["n"]:
                ranked = ranged.where(F.col("part") == r["part"]).withColumn("upto", F.sum("n").over(upto))
                middle[k] = ranked.where(F.col("upto") > k - before).agg(F.min("v")).first()[0]
        before += r["n"]
    return F.lit((middle[(total - 1) // 2] + middle[total // 2]) / 2.0)


def median_label(pairs: DataFrame, col: str = "catch_avg") -> DataFrame:
    """Adds ``median`` and ``high_catch`` (1 when strictly above the median)."""
    m = exact_median(pairs, col)
    return pairs.withColumn("median", m).withColumn("high_catch", (F.col(col) > F.col("median")).cast("int"))


def approx_median_label(pairs: DataFrame, col: str = "catch_avg", accuracy: int = 10000) -> DataFrame:
    """Adds ``q``, an approximate median (rank error at most N/accuracy), and the label."""
    q = pairs.agg(F.percentile_approx(col, 0.5, accuracy).cast("double")).scalar()
    return pairs.withColumn("q", q).withColumn("high_catch", (F.col(col) > F.col("q")).cast("int"))


Scorer = Callable[[DataFrame, DataFrame], DataFrame]


class ForestScorer:
    """Random forest on one feature; adds ``probability``, the class-1 probability.

    With no positive label every probability is 0, and with only positive
    labels every probability is 1. The forest draws its samples partition by
    partition, so training rows are dealt to a number of partitions that depends on
    their own number only and sorted there: with one seed, runs repeat exactly on any cluster.
    """

    def __init__(self, feature: str = "larvae_density", label: str = "high_catch", seed: int = 17,
                 num_trees: int = 100, max_depth: int = 12, max_bins: int = 256, rows_per_partition: int = 20_000):
        self.feature, self.label, self.rows_per_partition = feature, label, rows_per_partition
        self.params = dict(seed=seed, numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins)

    def fit(self, train: DataFrame, rows: int | None = None) -> PipelineModel:
        """The fitted forest; ``rows`` is the number of training rows if it is known."""
        rows = train.count() if rows is None else rows
        # Sums of doubles differ in their last digits with the order of addition: rows are dealt by their
        # other columns, which also spreads a common density, and the density is rounded.
        exact = [c for c, kind in train.dtypes if kind not in ("double", "float")]
        data = (train.repartition(1 + rows // self.rows_per_partition, *exact)
                .select(F.round(self.feature, 9).alias(self.feature), F.col(self.label).cast("double").alias("label_value"))
                .sortWithinPartitions(self.feature, "label_value"))
        assembler = VectorAssembler(inputCols=[self.feature], outputCol="features_vec")
        forest = RandomForestClassifier(featuresCol="features_vec", labelCol="label_value",
                                        probabilityCol="probability_vec", rawPredictionCol="raw_vec",
                                        predictionCol="predicted", **self.params)
        return Pipeline(stages=[assembler, forest]).fit(data)

    @staticmethod
    def apply(model: PipelineModel, df: DataFrame) -> DataFrame:
        cols = df.columns
        probs = vector_to_array(F.col("probability_vec"))
        scored = model.transform(df)
        return scored.select(*cols, F.when(F.size(probs) > 1, probs[1]).otherwise(F.lit(0.0)).alias("probability"))

    def __call__(self, train: DataFrame, target: DataFrame) -> DataFrame:
        counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum(self.label).alias("pos")).first()
        n, pos = counts["n"], counts["pos"] or 0
        if n == 0 or pos == 0:
            return target.withColumn("probability", F.lit(0.0))
        if pos == n:
            return target.withColumn("probability", F.lit(1.0))
        return self.apply(self.fit(train, n), target)


class MinMaxScorer:
    """Deterministic stand-in: the feature rescaled to [0, 1] over the training pairs."""

    def __init__(self, feature: str = "larvae_density"):
        self.feature = feature

    def __call__(self, train: DataFrame, target: DataFrame) -> DataFrame:
        lo = train.agg(F.min(self.feature)).scalar()
        hi = train.agg(F.max(self.feature)).scalar()
        x = F.col(self.feature)
        p = F.when(hi > lo, F.least(F.greatest((x - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
        return target.withColumn("probability", p)
