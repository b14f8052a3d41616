"""Forecast pipelines: labels, the classifier, cell predictions and the
intelligence table that the planner and insights read.

Pass A works on the rounded quarter-degree grid with a two-month lag between
larvae and catch; pass B works on the floored half-degree grid with all-time
cell means. The training pairs are checkpointed once, because the median,
the fit and the scoring each read them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, StringType, StructField, StructType)

from driftgrid.functions.dates import month_start
from driftgrid.functions.grid import grid_round, normalize_cell_key, parse_cell_key
from driftgrid.functions.labels import threshold_label
from driftgrid.operators import accuracy, features, ingest, model, weights
from driftgrid.session import checkpointed, output_dir
from driftgrid.sources import sinks
from driftgrid.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "larvae_samples"), read_table(spark, data_dir, "catch_records")


def _lagged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    larvae, catch = _inputs(spark, data_dir)
    return checkpointed(features.lagged_join(larvae, catch))


def median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged pairs labelled against the exact median of their mean catch."""
    return (model.median_label(_lagged_pairs(spark, data_dir))
            .select("region_id", "month", "catch_avg", "median", "high_catch"))


def approx_median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged pairs labelled against an approximate median (rank error ≤ 0.0001·N)."""
    return (model.approx_median_label(_lagged_pairs(spark, data_dir))
            .select("region_id", "month", "catch_avg", "q", "high_catch"))


def _holdout(df: DataFrame, key: str) -> F.Column:
    return F.abs(F.xxhash64(F.col(key))) % 5 == 0


def train_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     scorer: model.ForestScorer | None = None) -> DataFrame:
    """Fit the forest on all labelled lagged pairs, save it, and report held-out quality.

    A fifth of the cells (by key hash) is held out for a second fit whose area
    under the ROC curve and accuracy on the held-out cells are reported.
    """
    scorer = scorer or model.ForestScorer()
    labelled = checkpointed(model.median_label(_lagged_pairs(spark, data_dir)))
    out = output_dir(spark, "train_classifier", out_dir)
    counts = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("high_catch").alias("pos")).first()
    n, pos = counts["n"], counts["pos"] or 0
    auc = acc = None
    n_test = labelled.where(_holdout(labelled, "region_id")).count()
    if 0 < pos < n:
        scorer.fit(labelled).write().overwrite().save(f"{out}/model")
        train = labelled.where(~_holdout(labelled, "region_id"))
        test = labelled.where(_holdout(labelled, "region_id"))
        tc = train.agg(F.count(F.lit(1)), F.sum("high_catch")).first()
        if n_test > 0 and 0 < (tc[1] or 0) < tc[0]:
            scored = model.ForestScorer.apply(scorer.fit(train), test)
            scored = scored.withColumn("label_value", F.col("high_catch").cast("double"))
            auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label_value",
                                                metricName="areaUnderROC").evaluate(scored)
            acc = scored.agg(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("high_catch")).cast("double"))).first()[0]
    schema = StructType([StructField("model_path", StringType()), StructField("pairs", IntegerType()),
                         StructField("high_pairs", IntegerType()), StructField("num_trees", IntegerType()),
                         StructField("holdout_pairs", IntegerType()), StructField("holdout_auc", DoubleType()),
                         StructField("holdout_accuracy", DoubleType())])
    row = (f"{out}/model" if 0 < pos < n else None, n, pos, scorer.params["numTrees"], n_test, auc, acc)
    return spark.createDataFrame([row], schema)


PREDICTION_SCHEMA = StructType([
    StructField("region_id", StringType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("month", DateType()), StructField("larvae_density", DoubleType()),
    StructField("catch_avg", DoubleType()), StructField("high_catch", IntegerType()),
    StructField("pred_prob", DoubleType()), StructField("yield", StringType()),
])


def lagged_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       scorer: model.Scorer | None = None) -> DataFrame:
    """Pass A: per quarter-degree cell, the probability of an above-median catch two
    months after its latest larvae reading, and its class.

    Writes the predictions as a JSON Lines folder and as one JSON array file,
    and returns the JSON Lines output read back.
    """
    scorer = scorer or model.ForestScorer()
    labelled = checkpointed(model.median_label(_lagged_pairs(spark, data_dir)))
    latest = features.latest_per_cell(labelled.select("region_id", "month", "larvae_density", "catch_avg"))
    latest = latest.join(labelled.select("region_id", "month", "high_catch"), ["region_id", "month"])
    scored = scorer(labelled, latest)
    lat, lon = parse_cell_key(F.col("region_id"))
    preds = scored.select("region_id", lat.alias("lat"), lon.alias("lon"), "month", "larvae_density", "catch_avg",
                          "high_catch", F.col("probability").alias("pred_prob"),
                          threshold_label(F.col("probability"), "pass_a").alias("yield"))
    out = output_dir(spark, "lagged_predictions", out_dir)
    sinks.write_json_lines(preds, f"{out}/jsonl")
    stored = sinks.read_json_lines(spark, f"{out}/jsonl", PREDICTION_SCHEMA)
    sinks.write_json_array(stored, f"{out}/array", key="region_id")
    return stored


def peak_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  scorer: model.Scorer | None = None) -> DataFrame:
    """Pass A predictions with each cell's top catch species and best fishing months.

    Species lists are left-joined with peak months, and predictions with that,
    so a cell without catch species keeps one row with NULL species and month.
    """
    larvae, catch = _inputs(spark, data_dir)
    preds = lagged_predictions(spark, data_dir, out_dir and f"{out_dir}/predictions", scorer)
    lists = features.species_lists(features.top_species(features.species_counts(catch, grid="round")))
    peaks = features.peak_months(features.monthly_signal(larvae)).select(
        "region_id", F.col("rank").alias("peak_rank"), "best_month")
    enriched = lists.join(peaks, "region_id", "left")
    forecast = (preds.select("region_id", "lat", "lon", "yield", F.col("pred_prob").alias("confidence"))
                .join(enriched, "region_id", "left")
                .select("region_id", F.col("peak_rank").cast("int").alias("peak_rank"), "lat", "lon", "yield",
                        "confidence", "species", "best_month"))
    out = output_dir(spark, "peak_forecast", out_dir)
    sinks.write_json_lines(forecast, f"{out}/forecast")
    return forecast


def score_probability(spark: SparkSession, data_dir: str, scorer: model.Scorer | None = None) -> DataFrame:
    """Pass B: class-1 probability for every half-degree training cell."""
    scorer = scorer or model.ForestScorer()
    larvae, catch = _inputs(spark, data_dir)
    labelled = checkpointed(model.median_label(features.cell_join(larvae, catch)))
    return scorer(labelled, labelled).select("region_id", "larvae_density", "catch_avg", "high_catch", "probability")


INTELLIGENCE_COLUMNS = ["region_id", "lat", "lon", "species", "fish_month_str", "seasonal_score", "yield",
                        "confidence", "month"]

INTELLIGENCE_SCHEMA = StructType([
    StructField("region_id", StringType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("species", ArrayType(StringType())), StructField("fish_month_str", StringType()),
    StructField("seasonal_score", DoubleType()), StructField("yield", StringType()),
    StructField("confidence", DoubleType()), StructField("month", DateType()),
])


def build_intelligence(larvae: DataFrame, catch: DataFrame, scorer: model.Scorer | None = None) -> DataFrame:
    """The half-degree cell × year-month forecast table.

    Seasonal scores, each cell's species list and its predicted confidence are
    inner-joined on the normalised cell key: a cell needs all three.
    """
    scorer = scorer or model.ForestScorer()
    season = features.seasonal_score(larvae)
    lists = features.species_lists(features.top_species(features.species_counts(catch)))
    labelled = checkpointed(model.median_label(features.cell_join(larvae, catch)))
    scored = scorer(labelled, labelled)
    lat, lon = parse_cell_key(F.col("region_id"))
    preds = scored.select("region_id", lat.alias("lat"), lon.alias("lon"),
                          F.col("probability").alias("confidence"),
                          threshold_label(F.col("probability"), "pass_b").alias("yield"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", normalize_cell_key(F.col("region_id"))[0])

    joined = (keyed(season).join(keyed(lists).drop("region_id"), "_key")
              .join(keyed(preds).drop("region_id"), "_key"))
    return joined.select(*INTELLIGENCE_COLUMNS)


def intelligence(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 scorer: model.Scorer | None = None) -> DataFrame:
    """Build the intelligence table and replace the previous run's output whole.

    Writes Parquet partitioned by fishing month (so planners reading one month
    prune the rest) and JSON Lines records in the stored forecast form, with
    ``row_ord`` following ``(region_id, month)``.
    """
    larvae, catch = _inputs(spark, data_dir)
    built = build_intelligence(larvae, catch, scorer)
    out = output_dir(spark, "intelligence", out_dir)
    built.write.mode("overwrite").partitionBy("fish_month_str").parquet(f"{out}/parquet")
    stored = spark.read.schema(INTELLIGENCE_SCHEMA).parquet(f"{out}/parquet").select(*INTELLIGENCE_COLUMNS)
    sinks.write_json_lines(as_forecast_records(stored), f"{out}/records")
    return stored


def as_forecast_records(intel: DataFrame) -> DataFrame:
    """Intelligence rows in the stored forecast-record form.

    ``row_ord`` increases with ``(region_id, month)``: a global range sort,
    numbered by ``monotonically_increasing_id`` which grows with partition and
    position, so no single task has to number every row.
    """
    ordered = intel.orderBy("region_id", "month")
    return ordered.select(F.monotonically_increasing_id().alias("row_ord"), "region_id", "lat", "lon", "species",
                          "fish_month_str", "seasonal_score", "yield", "confidence",
                          F.lit(None).cast("double").alias("pred_prob_x"),
                          F.lit(None).cast("double").alias("pred_prob_y"))


def upcoming_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      scorer: model.Scorer | None = None) -> DataFrame:
    """Chance of a high catch in the fishing months for which no catch is known yet.

    Learned from all lagged pairs, applied to the larvae whose fishing month, two
    months on, is later than the last catch. Replaces the previous forecast.
    """
    scorer = scorer or model.ForestScorer()
    larvae, catch = _inputs(spark, data_dir)
    labelled = checkpointed(model.median_label(_lagged_pairs(spark, data_dir)))
    newest = _without_catch_yet(features.monthly_signal(larvae), catch)
    lists = features.species_lists(features.top_species(features.species_counts(catch, grid="round")))
    forecast = (scorer(labelled, checkpointed(newest)).join(lists, "region_id", "left")
                .select("region_id", "month", "fish_month", F.col("lat_bin").alias("lat"), F.col("lon_bin").alias("lon"),
                        "larvae_density", F.col("probability").alias("pred_prob"),
                        threshold_label(F.col("probability"), "pass_a").alias("yield"), "species"))
    return _stored(forecast, f"{output_dir(spark, 'upcoming_forecast', out_dir)}/forecast")


def _without_catch_yet(signal: DataFrame, catch: DataFrame) -> DataFrame:
    """Densities whose fishing month, two months on, is later than the last catch."""
    last = located_catch_months(catch).agg(F.max("month")).first()[0]
    newest = signal.where(F.col("larvae_density").isNotNull()).withColumn("fish_month", F.add_months("month", 2))
    return newest.where(F.col("fish_month") > F.lit(last)) if last else newest


def catch_weight_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kilograms that a haul of each species will bring per cell and coming fishing month.

    Every species carries the error of such forecasts over the last twelve months. Replaces the previous forecast.
    """
    larvae, catch = _inputs(spark, data_dir)
    signal = checkpointed(features.monthly_signal(larvae))
    hauls = ingest.catch_ingest(catch)[0].withColumns(
        {"lat_bin": grid_round(F.col("lat")), "lon_bin": grid_round(F.col("lon")), "month": month_start(F.col("ts"))})
    seen = checkpointed(weights.observations(hauls, signal))
    forecast = weights.weight_forecast(seen, _without_catch_yet(signal, catch))
    return _stored(forecast, f"{output_dir(spark, 'catch_weight_forecast', out_dir)}/forecast")


def located_catch_months(catch: DataFrame) -> DataFrame:
    """Months of the catch rows that have a position and a time (copies included)."""
    known = F.col("datetime_UTC").isNotNull() & F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    return catch.where(known).select(month_start(F.col("datetime_UTC")).alias("month"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cell_forecast_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           scorer: model.Scorer | None = None) -> DataFrame:
    """Each forecast of the intelligence table beside the catch that followed two months later.

    A catch is high above the median that the forecast's own labels use. Every row
    carries the figures of its confidence band; the bands alone are written as a report.
    """
    larvae, catch = _inputs(spark, data_dir)
    median = model.exact_median(features.cell_join(larvae, catch), "catch_avg")
    followed = (features.monthly_outcome(catch, "floor", shift_months=-2).where(F.col("catch_avg").isNotNull())
                .select("region_id", "month", "catch_avg"))
    judged = build_intelligence(larvae, catch, scorer).select("region_id", "month", "confidence").join(followed, ["region_id", "month"])
    judged = checkpointed(accuracy.with_bands(judged.withColumn("high_catch", (F.col("catch_avg") > median).cast("int"))))
    report = _stored(accuracy.calibration(judged), f"{output_dir(spark, 'cell_forecast_accuracy', out_dir)}/bands")
    # At most ten bands.
    return judged.join(F.broadcast(report), "band").select(
        "region_id", "month", "catch_avg", "high_catch", "confidence", "band", "band_rows", "band_confidence", "band_observed")


def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      scorer: model.Scorer | None = None) -> DataFrame:
    """Predict each year's catches from the pairs of earlier years only, and score the predictions.

    One classifier per calendar year; the scores alone are written as a report.
    """
    scorer = scorer or model.ForestScorer()
    pairs = checkpointed(_lagged_pairs(spark, data_dir).withColumn("year", F.year(F.add_months("month", 2))))
    years = sorted(r["year"] for r in pairs.select("year").distinct().collect())
    columns = ["region_id", "month", "year", "catch_avg", "threshold", "high_catch", "probability"]
    tested = [pairs.limit(0).select("region_id", "month", "year", "catch_avg", F.lit(0.0).alias("threshold"),
                                    F.lit(0).alias("high_catch"), F.lit(0.0).alias("probability"))]
    for year in years[1:]:
        known = pairs.where(F.col("year") < year)
        median = model.exact_median(known, "catch_avg")
        earlier = known.withColumn("high_catch", (F.col("catch_avg") > median).cast("int"))
        target = (pairs.where(F.col("year") == year).withColumn("threshold", median)
                  .withColumn("high_catch", (F.col("catch_avg") > F.col("threshold")).cast("int")))
        tested.append(scorer(earlier, target).select(*columns))
    rows = checkpointed(reduce(DataFrame.unionByName, tested))
    report = _stored(accuracy.yearly_scores(rows), f"{output_dir(spark, 'forecast_backtest', out_dir)}/years")
    # One row per calendar year.
    return rows.join(F.broadcast(report.drop("pairs")), "year").select(*columns, "brier", "auc")
