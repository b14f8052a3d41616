"""Operator tests on small frames built here, against brute force or stated values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from driftgrid.functions.dates import months_spanned, parse_iso_date
from driftgrid.functions.geo import haversine_km
from driftgrid.functions.grid import cell_key, grid_floor, grid_round, normalize_cell_key
from driftgrid.functions.labels import pct_half_even, pct_half_up, threshold_label
from driftgrid.functions.text import ical_escape, parse_decimal
from driftgrid.operators import model, saved, spatial


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def test_grid_keys(spark):
    df = spark.createDataFrame([(32.79, -117.3), (-0.1, 0.1), (0.125, -117.125)], "lat double, lon double")
    rows = df.select(cell_key(grid_round(F.col("lat")), grid_round(F.col("lon"))).alias("a"),
                     cell_key(grid_floor(F.col("lat")), grid_floor(F.col("lon"))).alias("b")).collect()
    assert rows[0]["a"] == "32.75_-117.25" and rows[0]["b"] == "32.5_-117.5"
    assert rows[1]["a"] == "0.0_0.0" and rows[1]["b"] == "-0.5_0.0"
    assert rows[2]["a"] == "0.25_-117.25"


def test_normalize_keys(spark):
    df = spark.createDataFrame([("32.500_-117.50",), ("bad",), ("1_2_3",), ("",),
                                ("32.550000000000004_-117.35000000000001",)], "k string")
    norm, lat, lon = normalize_cell_key(F.col("k"))
    got = [tuple(r) for r in df.select(norm, lat, lon).collect()]
    assert got == [("32.5_-117.5", 32.5, -117.5), ("bad", None, None), ("1_2_3", None, None), ("", None, None),
                   ("32.55_-117.35", 32.55, -117.35)]


def test_lenient_count_parse(spark):
    df = spark.createDataFrame([(" 12",), ("12.0",), ("1,204",), ("",), ("n/a",), ("3e1",), ("NaN",), ("NA",)],
                               "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [12.0, 12.0, None, None, None, 30.0, None, None]


def test_labels_and_percents(spark):
    df = spark.createDataFrame([(0.7,), (0.4,), (0.125,), (None,)], "v double")
    rows = df.select(threshold_label(F.col("v"), "pass_a"), pct_half_even(F.col("v")), pct_half_up(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["medium", "low", "low", None]
    assert rows[2][1] == 12 and rows[2][2] == 13


def test_ical_escape_order(spark):
    # Made-up location text with every character that needs escaping.
    df = spark.createDataFrame([("a\\b\nc,d;e",)], "t string")
    assert df.select(ical_escape(F.col("t"))).first()[0] == "a\\\\b\\nc\\,d\\;e"


def _random_points(n, seed):
    rnd = random.Random(seed)
    pts = []
    for _ in range(n):
        pts.append((rnd.uniform(-90, 90), rnd.uniform(-180, 180)))
    # Points at the poles and on both sides of the date line.
    pts += [(90.0, 0.0), (89.9, 120.0), (-90.0, 10.0), (10.0, 179.9), (10.0, -179.9), (0.0, 180.0)]
    return pts


def test_radius_join_equals_brute_force(spark):
    q = _random_points(150, 1)
    t = _random_points(300, 2)
    qdf = spark.createDataFrame(q, "q_lat double, q_lon double")
    tdf = spark.createDataFrame(t, "t_lat double, t_lon double")
    for small in (False, True):
        got = {(r.q_lat, r.q_lon, r.t_lat, r.t_lon) for r in spatial.radius_pairs(qdf, tdf, 1500.0, small).collect()}
        want = {(a, b, c, d) for a, b in q for c, d in t if _hav(a, b, c, d) <= 1500.0}
        assert got == want


def test_radius_join_spreads_a_crowded_coast(spark):
    # Positions along one coast: at this radius all of them share a cube or two.
    rnd = random.Random(5)
    coast = [(32.0 + 10 * i / 1500, -117.0 - rnd.random()) for i in range(1500)]
    q = spark.createDataFrame(coast, "q_lat double, q_lon double")
    t = spark.createDataFrame(coast[::3], "t_lat double, t_lon double")
    pairs = spatial.radius_pairs(q, t, 2500.0).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in pairs) == 1500 * 500
    assert max(r["count"] for r in pairs) < 2 * 1500 * 500 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_nearest_record_equals_brute_force(spark):
    q = _random_points(120, 3)
    t = [(lat, lon, i) for i, (lat, lon) in enumerate(_random_points(80, 4))]
    qdf = spark.createDataFrame(q, "q_lat double, q_lon double")
    tdf = spark.createDataFrame(t, "t_lat double, t_lon double, ord long")
    got = {(r.q_lat, r.q_lon): r.ord for r in spatial.nearest_record(qdf, tdf, "ord", []).collect()}
    for a, b in q:
        best = min(t, key=lambda x: (_hav(a, b, x[0], x[1]), x[2]))
        assert got[(a, b)] == best[2]


def test_nearest_in_degrees_equals_brute_force(spark):
    rnd = random.Random(5)
    q = [(rnd.uniform(-100, 100), rnd.uniform(-200, 200)) for _ in range(100)] + [(95.0, -91.0)]
    t = [(rnd.uniform(30, 50), rnd.uniform(-130, -115), f"Z{i:03d}") for i in range(60)]
    t.append((t[0][0], t[0][1], "A000"))  # a second zone at the same place, smaller id
    qdf = spark.createDataFrame(q, "q_lat double, q_lon double")
    tdf = (spark.createDataFrame(t, "t_lat double, t_lon double, zone_id string")
           .groupBy("t_lat", "t_lon").agg(F.min("zone_id").alias("zone_id")))
    got = {(r.q_lat, r.q_lon): r.zone_id for r in spatial.nearest_in_degrees(qdf, tdf, "zone_id", []).collect()}
    for a, b in q:
        best = min(t, key=lambda x: ((a - x[0]) ** 2 + (b - x[1]) ** 2, x[2]))
        assert got[(a, b)] == best[2]


def test_nearest_search_sorts_only_the_nearest_pairs(spark, monkeypatch):
    plans, keep = [], spatial.checkpointed
    monkeypatch.setattr(spatial, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    queries = spark.range(50).selectExpr("id / 100 q_lat", "0D q_lon")
    targets = spark.range(50).selectExpr("id / 100 t_lat", "0.001D t_lon", "string(id) name")
    assert spatial.nearest_in_degrees(queries, targets, "name", []).count() == 50
    assert any("_least" in p for p in plans) and all("_least" in p for p in plans if "SortAggregate" in p)


def test_exact_median(spark):
    rnd = random.Random(7)
    vals = [float(rnd.randint(0, 50)) for _ in range(5001)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = sorted(v for v in vals if v is not None and not math.isnan(v))
    assert df.select(model.exact_median(df, "x")).first()[0] == clean[len(clean) // 2]
    for given, want in (([1.0, 2.0, 3.0, 4.0], 2.5), ([5.0, 5.0, 5.0, 9.0], 5.0), ([7.0], 7.0), ([], None)):
        some = spark.createDataFrame([(v,) for v in given], "x double")
        assert spark.range(1).select(model.exact_median(some, "x")).first()[0] == want


def test_median_label_rules(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "catch_avg double")
    assert [r.high_catch for r in model.median_label(df).orderBy("catch_avg").collect()] == [0, 0, 1, 1]
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "catch_avg double")
    assert [r.high_catch for r in model.median_label(same).collect()] == [0, 0, 0]


def test_forest_laws(spark):
    rnd = random.Random(11)
    # Planted relation: density above 50 usually means a high catch.
    rows = [(f"c{i}", float(d), int((d > 50) != (rnd.random() < 0.1))) for i, d in
            enumerate(rnd.uniform(0, 100) for _ in range(300))]
    rows.append(("dup", rows[0][1], rows[0][2]))
    df = spark.createDataFrame(rows, "region_id string, larvae_density double, high_catch int")
    scorer = model.ForestScorer(num_trees=20, max_depth=6)
    a = {r.region_id: r.probability for r in scorer(df, df).collect()}
    b = {r.region_id: r.probability for r in scorer(df, df).collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert a["dup"] == a["c0"]
    labels = {r[0]: r[2] for r in rows}
    ones = [p for k, p in a.items() if labels[k] == 1]
    zeros = [p for k, p in a.items() if labels[k] == 0]
    assert sum(ones) / len(ones) > sum(zeros) / len(zeros)
    zero = df.withColumn("high_catch", F.lit(0))
    assert {r.probability for r in scorer(zero, zero).collect()} == {0.0}
    one = df.withColumn("high_catch", F.lit(1))
    assert {r.probability for r in scorer(one, one).collect()} == {1.0}


def _replay(events, limit=saved.LIMIT):
    """The rules of saved lists, event by event."""
    items = []
    for e in events:
        if e["op"] == "clear":
            items = []
            continue
        items = [i for i in items if (i["zone_id"], i["species"]) != (e["zone_id"], e["species"])]
        if e["op"] == "add":
            items = [e, *items][:limit]
    return items


def test_saved_replay_eviction():
    events = [{"op": "add", "zone_id": f"z{i}", "species": "s", "zone_name": None, "lat": None, "lon": None,
               "yield": None, "confidence": None, "window_start": None, "window_end": None,
               "added_at": i, "event_id": i} for i in range(51)]
    events.append({**events[-1], "op": "remove", "added_at": 100, "event_id": 100})
    items = _replay(events)
    assert len(items) == 49
    assert items[0]["zone_id"] == "z49" and items[-1]["zone_id"] == "z1"


def test_saved_items_equals_full_replay(spark):
    rnd = random.Random(3)
    rows = []
    eid = 0
    for user in (1, 2, 3):
        for _ in range(400 if user == 1 else 60):
            eid += 1
            op = rnd.choices(["add", "remove", "clear"], [0.8, 0.18, 0.02])[0]
            z = f"z{rnd.randint(0, 70)}"
            rows.append((eid, user, op, rnd.randint(0, 500), z, "n", 1.0, 2.0, "sp", 0.5, 0.5, "a", "b", "x"))
    rows.append(rows[5])  # a repeated delivery
    cols = ("event_id long, user_id long, op string, added_at long, zone_id string, zone_name string, lat double, "
            "lon double, species string, yield double, confidence double, window_start string, window_end string, "
            "explanation string")
    df = spark.createDataFrame(rows, cols).withColumn("received_at", F.current_timestamp())
    got = sorted((r.user_id, r.position, r.zone_id, r.event_id) for r in saved.saved_items(df).collect())
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in cols.split(", ")]).drop_duplicates("event_id")
    want = []
    for user, g in pdf.sort_values(["added_at", "event_id"]).groupby("user_id"):
        for i, it in enumerate(_replay(g.to_dict("records"))):
            want.append((user, i + 1, it["zone_id"], it["event_id"]))
    assert got == sorted(want)


def test_months_spanned_and_parse(spark):
    df = spark.createDataFrame([("2025-12-15", "2027-01-02")], "a string, b string")
    r = df.select(months_spanned(parse_iso_date(F.col("a")), parse_iso_date(F.col("b"))).alias("m")).first()
    assert r.m[0] == "December" and len(r.m) == 12


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(*[F.col(c) for c in "abcd"])).first()[0] is None


def test_saved_items_heavy_users_equal_full_replay(spark):
    rnd = random.Random(19)
    rows = []
    eid = 0
    for user, keys in ((7, 90), (8, 140), (9, 55)):
        t = 0
        for _ in range(700):
            eid += 1
            t += rnd.randint(0, 3)  # repeated added_at values tie on event_id
            op = "remove" if rnd.random() < 0.25 else "add"
            rows.append((eid, user, op, t, f"z{rnd.randint(0, keys)}", "n", None, None, "sp", None, None, None, None,
                         None))
    cols = ("event_id long, user_id long, op string, added_at long, zone_id string, zone_name string, lat double, "
            "lon double, species string, yield double, confidence double, window_start string, window_end string, "
            "explanation string")
    df = spark.createDataFrame(rows, cols).withColumn("received_at", F.current_timestamp())
    got = sorted((r.user_id, r.position, r.zone_id, r.event_id) for r in saved.saved_items(df).collect())
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in cols.split(", ")])
    want = []
    for user, g in pdf.sort_values(["added_at", "event_id"]).groupby("user_id"):
        for i, it in enumerate(_replay(g.to_dict("records"))):
            want.append((user, i + 1, it["zone_id"], it["event_id"]))
    assert got == sorted(want)
    unlimited = sum(len(_replay(g.to_dict("records"), limit=10**9))
                    for _, g in pdf.sort_values(["added_at", "event_id"]).groupby("user_id"))
    assert unlimited > len(want)  # the limit evicted items that a later removal could not bring back
