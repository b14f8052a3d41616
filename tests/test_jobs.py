"""Job-level tests on the sf0.01 tables: laws, round trips and batch/stream agreement."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from driftgrid.functions.grid import cell_key, grid_round
from driftgrid.operators import model
from driftgrid.plans import forecast, observations, planner, streams, surface
from driftgrid.sources import schemas
from driftgrid.sources.tables import read_table
from driftgrid.streaming.series import MonthlySeriesStore


def _same_rows(a, b, cols):
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_lagged_predictions_laws(spark, small_dir, out_dir):
    preds = forecast.lagged_predictions(spark, small_dir, out_dir, model.ForestScorer(num_trees=20, max_depth=6))
    rows = preds.collect()
    assert rows and all(0.0 <= r.pred_prob <= 1.0 for r in rows)
    for r in rows:
        want = "high" if r.pred_prob > 0.7 else "medium" if r.pred_prob > 0.4 else "low"
        assert r.yield_ == want if hasattr(r, "yield_") else r["yield"] == want
    latest = observations.latest_per_cell(spark, small_dir)
    assert _same_rows(preds, latest, ["region_id", "month"])
    array = spark.read.schema(forecast.PREDICTION_SCHEMA).option("multiLine", "true").json(f"{out_dir}/array")
    assert _same_rows(preds, array, forecast.PREDICTION_SCHEMA.fieldNames())


def test_intelligence_laws(spark, small_dir, out_dir):
    intel = forecast.intelligence(spark, small_dir, out_dir, model.MinMaxScorer())
    per_cell = intel.groupBy("region_id").agg(
        *[F.count_distinct(F.to_json(F.struct(c))).alias(c) for c in ("lat", "lon", "species", "yield", "confidence")])
    assert per_cell.where("lat > 1 or lon > 1 or species > 1 or yield > 1 or confidence > 1").count() == 0
    for r in intel.select("confidence", "yield").distinct().collect():
        assert 0.0 <= r.confidence <= 1.0
        assert r["yield"] == ("high" if r.confidence > 0.6 else "medium" if r.confidence > 0.3 else "low")
    season = observations.seasonal_score(spark, small_dir)
    assert intel.join(season, ["region_id", "month"], "left_anti").count() == 0
    assert os.path.isdir(f"{out_dir}/parquet") and any(p.startswith("fish_month_str=") for p in os.listdir(f"{out_dir}/parquet"))


def test_intelligence_export_round_trip(spark, small_dir, out_dir):
    counts = planner.intelligence_export(spark, small_dir, out_dir)
    assert counts.agg(F.sum("records")).first()[0] == planner.forecast_records_load(spark, small_dir, out_dir).count()


def test_series_upsert_equals_recomputation(spark, small_dir, out_dir):
    merged = streams.monthly_series_upsert(spark, small_dir, out_dir=out_dir)
    full = observations.monthly_signal(spark, small_dir)
    cols = ["region_id", "month", "n_samples"]
    assert _same_rows(merged, full, cols)
    diff = merged.join(full, ["region_id", "month"]).where(
        F.abs(F.coalesce(merged.larvae_density - full.larvae_density, F.lit(0.0))) > 1e-9)
    assert diff.count() == 0


def _stage(df, order_col, slices=4):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/arrivals"
    bounds = df.approxQuantile(order_col + "_us", [i / slices for i in range(1, slices)], 0.0)
    edges = [None, *bounds, None]
    for i in range(slices):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col + "_us") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col + "_us") <= edges[i + 1])
        part.drop(order_col + "_us").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_signal_stream_equals_batch(spark, small_dir, out_dir):
    larvae = read_table(spark, small_dir, "larvae_samples").withColumn("ingested_at_us", F.unix_micros("ingested_at"))
    series = streams.monthly_signal_stream(spark, _stage(larvae, "ingested_at"), out_dir)
    assert _same_rows(series, observations.monthly_signal(spark, small_dir), ["region_id", "month", "n_samples"])


def test_saved_items_stream_equals_batch(spark, small_dir, out_dir):
    events = read_table(spark, small_dir, "saved_item_events").withColumn("received_at_us", F.unix_micros("received_at"))
    lists = streams.saved_items_stream(spark, _stage(events, "received_at"), out_dir)
    batch = surface.saved_items(spark, small_dir, out_dir)
    assert _same_rows(lists, batch, ["user_id", "position", "zone_id", "species", "event_id", "added_at"])


def test_merging_tows_again_changes_nothing(spark, small_dir, out_dir):
    store = MonthlySeriesStore(spark, f"{out_dir}/series")
    tows = read_table(spark, small_dir, "larvae_samples").where("ingested_at < '2020-01-01'")
    store.merge(tows)
    once = sorted(map(str, store.series().collect()))
    store.merge(tows)
    assert once and sorted(map(str, store.series().collect())) == once


def test_saved_lists_take_events_of_any_age(spark, out_dir):
    # Made-up events, one arriving file a line: a clear of day 50 arrives after the add of day 100, the first add twice.
    arrivals = [[(1, "add", 40, "a"), (2, "add", 100, "b")], [(1, "add", 40, "a"), (3, "clear", 50, None)], [(4, "add", 45, "c"), (5, "add", 60, "d")]]
    day = 24 * 3600 * 1000
    for rows in arrivals:
        events = spark.createDataFrame([(i, 7, op, d * day, zone) for i, op, d, zone in rows], "event_id long, user_id long, op string, added_at long, zone_id string")
        missing = [f for f in schemas.SAVED_ITEM_EVENTS.fields if f.name not in events.columns]
        events = events.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        events.coalesce(1).write.mode("append").parquet(f"{out_dir}/arrivals")
    lists = streams.saved_items_stream(spark, f"{out_dir}/arrivals", out_dir)
    assert [(r.position, r.zone_id) for r in lists.orderBy("position").collect()] == [(1, "b"), (2, "d")]


def test_request_status_agrees_with_rankings(spark, small_dir, out_dir):
    recs = planner.recommendations(spark, small_dir, out_dir)
    status = spark.read.parquet(f"{out_dir}/status")
    assert status.count() == read_table(spark, small_dir, "trip_requests").count()
    counts = recs.groupBy("request_id").count()
    joined = status.join(counts, "request_id", "left")
    assert joined.where("status = 'ok' and (count is null or count != ranked)").count() == 0
    assert joined.where("status != 'ok' and count is not null").count() == 0
    assert recs.where("rank < 1 or rank > 14").count() == 0
    tiers = planner.fallback_tier(spark, small_dir)
    assert _same_rows(status.where("status = 'ok'").select("request_id", "tier"),
                      tiers.where("tier is not null").select("request_id", "tier"), ["request_id", "tier"])


def test_surface_and_geojson(spark, small_dir, out_dir):
    grid = surface.coastal_grid(spark, small_dir)
    assert grid.count() == 113 * 11 * 12 and grid.select("tile_id").distinct().count() == 113 * 11 * 12
    tiles = surface.suitability_surface(spark, small_dir)
    assert tiles.where("value < 0.08 or value > 1").count() == 0
    docs = surface.tile_geojson(spark, small_dir, out_dir).collect()
    assert sum(r.features for r in docs) == tiles.count()
    for r in docs:
        fc = json.loads(r.document)
        assert fc["type"] == "FeatureCollection" and len(fc["features"]) == r.features


def test_day_events(spark, small_dir, out_dir):
    ev = surface.day_events_calendar(spark, small_dir, out_dir)
    for r in ev.collect():
        assert r.starts_at.hour == 6 and r.ends_at.hour == 10
        assert "UID" not in r.event and "\n" not in r.location_text


def test_forest_does_not_depend_on_partitions(spark, small_dir):
    scorer = model.ForestScorer(num_trees=20)
    before, runs = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("4", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            runs.append(sorted((r.region_id, r.probability) for r in forecast.score_probability(spark, small_dir, scorer).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]


def test_approximate_median_is_near_the_middle(spark, small_dir):
    rows = forecast.approx_median_label(spark, small_dir).where("catch_avg is not null").collect()
    q, = {r.q for r in rows}
    below, upto = sum(r.catch_avg < q for r in rows), sum(r.catch_avg <= q for r in rows)
    assert below <= 0.5001 * len(rows) + 1 and upto >= 0.4999 * len(rows) - 1
    assert all(r.high_catch == int(r.catch_avg > q) for r in rows)


def test_approximate_sectors_are_near_the_exact_number(spark, small_dir):
    cells = {}
    for r in read_table(spark, small_dir, "forecast_records").select("fish_month_str", "region_id").collect():
        cells.setdefault(r.fish_month_str, []).append(r.region_id)
    rows = planner.approx_active_sectors(spark, small_dir).collect()
    assert {r.fish_month_str: r.exact_rows for r in rows} == {m: len(c) for m, c in cells.items()}
    assert all(abs(r.approx_cells - len(set(cells[r.fish_month_str]))) <= 1 + 0.05 * len(set(cells[r.fish_month_str])) for r in rows)


def test_peak_forecast_joins_predictions_with_species_and_months(spark, small_dir, out_dir):
    scorer = model.MinMaxScorer()
    rows = forecast.peak_forecast(spark, small_dir, out_dir, scorer).collect()
    seen, peaks = {}, {}
    for r in read_table(spark, small_dir, "catch_records").dropDuplicates(["ship", "set", "scientificName"]).where("Latitude is not null and Longitude is not null").select(
            cell_key(grid_round(F.col("Latitude")), grid_round(F.col("Longitude"))).alias("cell"), "scientificName").collect():
        seen.setdefault(r.cell, Counter())[r.scientificName] += 1
    for r in observations.peak_months(spark, small_dir).collect():
        peaks.setdefault(r.region_id, []).append((r["rank"], r.best_month))
    expected = []
    for p in forecast.lagged_predictions(spark, small_dir, f"{out_dir}/again", scorer).collect():
        counts = seen.get(p.region_id)
        top = counts and sorted(counts, key=lambda name: (-counts[name], name))[:3]
        months = (top and peaks.get(p.region_id)) or [(None, None)]
        expected += [(p.region_id, rank, p["yield"], top, month) for rank, month in months]
    assert sorted(map(repr, expected)) == sorted(repr((r.region_id, r.peak_rank, r["yield"], r.species, r.best_month)) for r in rows)


def test_classifier_learns_what_density_says(spark, small_dir, out_dir, monkeypatch):
    """Invented pairs in which a high density always goes with a high catch."""
    pairs = spark.range(400).selectExpr("concat('c', id) region_id", "date'2024-03-01' month", "double(id) larvae_density", "double(id) catch_avg")
    monkeypatch.setattr(forecast, "_lagged_pairs", lambda spark, data_dir: pairs)
    report = forecast.train_classifier(spark, small_dir, out_dir, model.ForestScorer(num_trees=20, max_depth=5)).first().asDict()
    assert min(v for k, v in report.items() if "auc" in k or "acc" in k) > 0.95
    stored = model.ForestScorer.apply(PipelineModel.load(f"{out_dir}/model"), pairs).collect()
    assert all((r.probability > 0.5) == (r.larvae_density > 199.5) for r in stored if abs(r.larvae_density - 199.5) > 5)


def test_fresh_recommendations_come_from_the_rebuilt_forecasts(spark, small_dir, out_dir):
    recs = planner.fresh_recommendations(spark, small_dir, out_dir, model.MinMaxScorer()).collect()
    rebuilt = {(r.region_id, r.fish_month_str): set(r.species or []) for r in spark.read.parquet(f"{out_dir}/forecast_records").collect()}
    by_request = {}
    for r in recs:
        assert r.species in rebuilt[r.region_id, r.fish_month_str]
        by_request.setdefault(r.request_id, []).append((r["rank"], -r.score))
    assert recs and all([n for n, _ in sorted(x)] == list(range(1, len(x) + 1)) and [s for _, s in sorted(x)] == sorted(s for _, s in x) for x in by_request.values())


def test_sessions_equal_a_plain_replay_however_events_arrive(spark, small_dir, out_dir):
    events = read_table(spark, small_dir, "saved_item_events").orderBy("received_at").collect()
    schema, third = schemas.SAVED_ITEM_EVENTS, len(events) // 3
    for i in (0, 2, 1):  # the last third arrives before the second, and a stop lies between
        spark.createDataFrame(events[i * third : (i + 1) * third if i < 2 else None], schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/events")
        if i != 2:
            found = streams.saved_list_sessions(spark, f"{out_dir}/events", f"{out_dir}/job")
    users = {}
    for r in {r.event_id: r for r in events}.values():
        users.setdefault(r.user_id, []).append((r.added_at, r.op))
    expected = []
    for user, changes in users.items():
        bursts, last = [], None
        for at, op in sorted(changes):
            if last is None or at - last >= 30 * 60_000:
                bursts.append([])
            bursts[-1].append((at, op))
            last = at
        expected += [(user, b[0][0], b[-1][0], len(b), *(sum(op == o for _, op in b) for o in ("add", "remove", "clear"))) for b in bursts]
    millis = [F.unix_millis(c).alias(c) for c in ("session_start", "session_end")]
    assert sorted(map(tuple, found.select("user_id", *millis, "events", "adds", "removes", "clears").collect())) == sorted(expected)
