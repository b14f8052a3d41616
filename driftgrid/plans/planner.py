"""Jobs over the stored forecast records: loading, search, planning and insights.

The planner and the insights read the forecast records once per batch of
requests; every request of the batch is answered by the same joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from driftgrid.functions.grid import normalize_cell_key
from driftgrid.functions.labels import (clamp, five_class, normalize_yield, pct_half_even, pct_half_up,
                                        threshold_label)
from driftgrid.operators import ingest, insights as ins, planner as pl, spatial
from driftgrid.session import checkpointed, output_dir
from driftgrid.sources import schemas, sinks
from driftgrid.sources.tables import read_forecast_json_checked, read_parquet_or_empty, read_parquet_whole, read_table, table_path


def load_forecast_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed forecast records from ``path``, and one row with the source's ``state`` and its records read and skipped.

    A source is loaded whole or not at all: a missing or damaged one gives no rows.
    """
    raw, state = read_parquet_whole(spark, path, schemas.FORECAST_RECORDS)
    report = raw.agg(F.lit(state).alias("state"), F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("skipped"),
                     F.count(F.lit(1)).alias("read"))
    return ingest.typed_forecasts(raw), report


def _typed(spark: SparkSession, path: str) -> DataFrame:
    """Typed records straight from the source; a missing one gives no rows, a damaged one fails the job."""
    return ingest.typed_forecasts(read_parquet_or_empty(spark, path, schemas.FORECAST_RECORDS))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, table_path(data_dir, "forecast_records"))


def forecast_records_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed forecast records; the source's state and the count of skipped records are written alongside."""
    records, report = load_forecast_records(spark, table_path(data_dir, "forecast_records"))
    report.write.mode("overwrite").json(f"{output_dir(spark, 'forecast_records_load', out_dir)}/skipped")
    return records.select(*ingest.FORECAST_COLUMNS)


def explode_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per species element of each located forecast record."""
    raw = read_table(spark, data_dir, "forecast_records")
    return (raw.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("row_ord", F.posexplode("species").alias("pos", "species"))
            .select("row_ord", F.col("pos").cast("int").alias("pos"), "species"))


def normalize_cell_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical two-decimal cell keys of stored records; malformed keys unchanged."""
    raw = read_table(spark, data_dir, "forecast_records")
    norm, lat, lon = normalize_cell_key(F.col("region_id"))
    return raw.select("row_ord", "region_id", norm.alias("norm_region_id"), lat.alias("key_lat"), lon.alias("key_lon"))


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class, percent and clamp rule applied to each record's confidence and yield text."""
    raw = read_table(spark, data_dir, "forecast_records")
    v = F.col("confidence")
    return raw.select("row_ord", *[threshold_label(v, p).alias(p) for p in
                                   ("pass_a", "pass_b", "insights", "forecast", "tile")],
                      five_class(v).alias("five_class"), pct_half_even(v).alias("pct_even"),
                      pct_half_up(v).alias("pct_up"), clamp(v, 0.05, 0.99).alias("clamped"),
                      normalize_yield(F.col("yield")).alias("yield_norm"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sectors (distinct stored keys) and mean confidence in percent, NULL as 0."""
    raw = read_table(spark, data_dir, "forecast_records")
    return raw.agg(F.count_distinct("region_id").alias("active_sectors"),
                   (F.coalesce(F.avg(F.coalesce(F.col("confidence"), F.lit(0.0))), F.lit(0.0)) * F.lit(100.0))
                   .alias("avg_confidence_pct"),
                   F.count(F.lit(1)).alias("records"))


def approx_active_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cells per fishing month (HyperLogLog++, 1% relative error)."""
    raw = read_table(spark, data_dir, "forecast_records")
    return raw.groupBy("fish_month_str").agg(
        F.approx_count_distinct("region_id", rsd=0.01).cast("long").alias("approx_cells"),
        F.count(F.lit(1)).alias("exact_rows"))


def _trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.prepare_requests(read_table(spark, data_dir, "trip_requests"))


def _valid_positions(prepared: DataFrame) -> DataFrame:
    return (prepared.where(pl.in_range(F.col("lat"), F.col("lon")))
            .select("request_id", "lat", "lon"))


def radius_search(spark: SparkSession, data_dir: str, max_km: float = pl.NEAR_KM) -> DataFrame:
    """All located forecast records within ``max_km`` of each request position."""
    req = _valid_positions(_trip_requests(spark, data_dir))
    recs = _records(spark, data_dir).select("row_ord", "lat", "lon")
    qpos = req.select(F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct()
    tpos = recs.select(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")).distinct()
    pairs = spatial.radius_pairs(qpos, tpos, max_km)
    return (req.join(pairs, (F.col("lat") == F.col("q_lat")) & (F.col("lon") == F.col("q_lon")))
            .join(recs.withColumnsRenamed({"lat": "t_lat", "lon": "t_lon"}), ["t_lat", "t_lon"])
            .select("request_id", "row_ord", "distance_km"))


def _tiered(spark: SparkSession, data_dir: str, k: int | None = None) -> tuple[DataFrame, DataFrame]:
    prepared = _trip_requests(spark, data_dir)
    cands = pl.tiered_candidates(pl.signatures_of(prepared), _records(spark, data_dir), k=k)
    return prepared, cands


def fallback_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: the first non-empty tier (NULL if none) and its pair count."""
    prepared, cands = _tiered(spark, data_dir, k=1)
    summary = pl.attach(prepared, pl.tier_summary(cands, _records(spark, data_dir))).select("request_id", "tier", "candidates")
    return (prepared.where("valid").select("request_id").join(summary, "request_id", "left")
            .select("request_id", F.col("tier").cast("int").alias("tier"),
                    F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates")))


def best_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and lower-cased species name, the best candidate in the chosen tier."""
    prepared, cands = _tiered(spark, data_dir)
    best = pl.attach(prepared, pl.best_per_species(cands))
    return best.select("request_id", "species_key", "species", "row_ord", F.col("pos").cast("int").alias("pos"),
                       "distance_km", "score")


def recommend_requests(spark: SparkSession, prepared: DataFrame, records: DataFrame,
                       out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ranked recommendations and request status for prepared requests.

    When ``out`` is given both tables are written there and read back.
    """
    recs, tiers = pl.recommend(prepared, records)
    status = pl.request_status(prepared, records, tiers, recs)
    if out:
        recs.write.mode("overwrite").parquet(f"{out}/ranked")
        recs = prepared.sparkSession.read.parquet(f"{out}/ranked")
        status = pl.request_status(prepared, records, tiers, recs)
        status.write.mode("overwrite").parquet(f"{out}/status")
        status = prepared.sparkSession.read.parquet(f"{out}/status")
    return recs, status


def recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch trip planner: the top 14 species per request, written with request status."""
    out = output_dir(spark, "recommendations", out_dir)
    recs, _ = recommend_requests(spark, _trip_requests(spark, data_dir), _records(spark, data_dir), out)
    return recs


def recommendations_by_common_name(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trip planner for filters that name fish by common name."""
    out = output_dir(spark, "recommendations_by_common_name", out_dir)
    prepared = pl.with_scientific_names(_trip_requests(spark, data_dir), read_table(spark, data_dir, "species_names"))
    recs, _ = recommend_requests(spark, prepared, _records(spark, data_dir), out)
    return recs.drop("notice", "explanation")


def planner_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: ``invalid``, ``no_data``, ``no_candidates`` or ``ok``, tier and ranked count."""
    _, status = recommend_requests(spark, _trip_requests(spark, data_dir), _records(spark, data_dir))
    return status


def nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with a valid position, the nearest located record at any distance."""
    req = _valid_positions(_trip_requests(spark, data_dir))
    raw = read_parquet_or_empty(spark, table_path(data_dir, "forecast_records"), schemas.FORECAST_RECORDS)
    recs = raw.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # One target per position: the smallest row_ord, which wins any distance tie.
    targets = (recs.groupBy(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"))
               .agg(F.min("row_ord").alias("row_ord")))
    qpos = req.select(F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    near = spatial.nearest_record(qpos, targets, "row_ord", [])
    return (req.join(near, (F.col("lat") == F.col("q_lat")) & (F.col("lon") == F.col("q_lon")))
            .join(recs.drop("lat", "lon"), "row_ord")
            .select("request_id", "row_ord", "region_id", "distance_km",
                    F.array_join("species", ", ").alias("species"), F.col("yield").alias("yield_level"),
                    pct_half_even(F.col("confidence")).alias("confidence_pct"),
                    F.col("fish_month_str").alias("best_window")))


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date arithmetic of every trip request whose two dates parse."""
    return ins.request_dates(read_table(spark, data_dir, "trip_requests"))


def _insight_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "insight_requests"), read_table(spark, data_dir, "forecast_records")


def search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records matching each insight request's location text."""
    return ins.search_records(*_insight_inputs(spark, data_dir))


def species_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence per insight request and species in its lagged month window."""
    return ins.species_confidence(*_insight_inputs(spark, data_dir)).select(
        "request_id", "species", "avg_confidence", "n_pairs")


def insights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five species per insight request; unanswered requests are reported."""
    requests, records = _insight_inputs(spark, data_dir)
    out = output_dir(spark, "insights", out_dir)
    ins.insights(requests, records).write.mode("overwrite").parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    dated = ins.request_dates(requests).select("request_id", F.lit(True).alias("dated"))
    report = (requests.select("request_id").join(dated, "request_id", "left")
              .join(ranked.select("request_id").distinct().withColumn("answered", F.lit(True)), "request_id", "left")
              .where(F.col("answered").isNull())
              .select("request_id", F.when(F.col("dated").isNull(), F.lit("unparsable_dates"))
                      .otherwise(F.lit("no_match")).alias("reason")))
    report.write.mode("overwrite").parquet(f"{out}/unanswered")
    return ranked


def stored_forecasts_from_json(spark: SparkSession, stores: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Stored forecasts of one or more JSON ``stores`` (name to path), in the form the planner reads.

    A store is read whole or not at all: a damaged or missing one gives no rows.
    A report names the state of every store and counts its skipped records.
    """
    out = output_dir(spark, "stored_forecasts_from_json", out_dir)
    loaded, report = [], []
    for store, path in stores.items():
        raw = read_forecast_json_checked(spark, path)
        if raw is None:
            report.append((store, "missing", 0, 0))
            continue
        raw = checkpointed(raw)
        n, skipped, damaged = raw.agg(F.count("*"), F.count_if(F.col("lat").isNull() | F.col("lon").isNull()),
                                      F.count("damaged")).first()
        report.append((store, "damaged", 0, 0) if damaged else (store, "ok", n, skipped))
        if not damaged:
            loaded.append(ingest.typed_forecasts(raw).select(F.lit(store).alias("store"), *ingest.FORECAST_COLUMNS))
    spark.createDataFrame(report, "store string, state string, read long, skipped long").write.mode("overwrite").json(f"{out}/report")
    nothing = ingest.typed_forecasts(spark.createDataFrame([], schemas.FORECAST_RECORDS))
    return reduce(DataFrame.unionByName, loaded, nothing.select(F.lit("").alias("store"), *ingest.FORECAST_COLUMNS))


FORECAST_LOADED_SCHEMA = StructType(
    [f for f in schemas.FORECAST_RECORDS.fields if f.name not in ("pred_prob_x", "pred_prob_y")]
    + [StructField("pred", DoubleType())])


def intelligence_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loaded records as JSON Lines by fishing month and as one JSON array,
    check both read back to the same rows, and count records per month."""
    records = _records(spark, data_dir).select(*ingest.FORECAST_COLUMNS)
    out = output_dir(spark, "intelligence_export", out_dir)
    sinks.write_json_lines(records, f"{out}/by_month", partition_by=["fish_month_str"])
    lines = sinks.read_json_lines(spark, f"{out}/by_month", FORECAST_LOADED_SCHEMA).select(*ingest.FORECAST_COLUMNS)
    sinks.write_json_array(records, f"{out}/array", key="row_ord")
    array = sinks.read_json_array(spark, f"{out}/array", FORECAST_LOADED_SCHEMA).select(*ingest.FORECAST_COLUMNS)
    for name, back in (("JSON Lines", lines), ("JSON array", array)):
        if records.exceptAll(back).limit(1).count() or back.exceptAll(records).limit(1).count():
            raise RuntimeError(f"{name} export does not read back to the written records")
    return lines.groupBy("fish_month_str").agg(F.count(F.lit(1)).alias("records"))



def fresh_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          scorer=None) -> DataFrame:
    """Rebuild the forecast table from raw tows and catches, then plan every trip request on it.

    The rebuilt table is written in the stored forecast-record form and read
    back, so the planner sees exactly what a later batch would read.
    """
    from driftgrid.plans import forecast

    out = output_dir(spark, "fresh_recommendations", out_dir)
    larvae = read_table(spark, data_dir, "larvae_samples")
    catch = read_table(spark, data_dir, "catch_records")
    rebuilt = forecast.as_forecast_records(forecast.build_intelligence(larvae, catch, scorer))
    rebuilt.write.mode("overwrite").parquet(f"{out}/forecast_records")
    records = _typed(spark, f"{out}/forecast_records")
    recs, _ = recommend_requests(spark, _trip_requests(spark, data_dir), records, f"{out}/planner")
    return recs.select("request_id", "rank", "species", "region_id", "lat", "lon", "confidence", "yield",
                       "yield_level", "fish_month_str", "seasonal_score", "score", "tier")
