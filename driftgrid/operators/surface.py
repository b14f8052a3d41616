"""Coastline lookup, latitude bands and the species suitability surface.

The small fixed dimension tables (coast knots, species profiles) never meet
the big tables through a join. The knots become per-degree buckets of
segments (a broadcast equi-join), and the profiles are folded into one array
by a scalar subquery, which every row then scores with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgrid.functions.dates import parse_iso_date
from driftgrid.functions.labels import clamp01, threshold_label
from driftgrid.operators.ordering import with_positions

# Coastal latitude bands, south to north: a latitude below each bound takes that
# name; anything further north is the last name.
LATITUDE_BANDS = (
    (33.5, "San Diego Bight"),
    (34.5, "Southern California Bight"),
    (36.0, "Central California Coast"),
    (37.5, "Monterey Bay"),
    (38.5, "Gulf of the Farallones"),
    (40.0, "Mendocino Coast"),
    (42.0, "Cape Mendocino"),
    (44.0, "Southern Oregon Coast"),
    (46.0, "Central Oregon Coast"),
    (47.5, "Columbia River Mouth"),
)
NORTHERN_BAND = "Olympic Coast"

# Coastal grid: 113 latitudes every 0.15° from 32.2°, 11 points from 1.6° west of the coast.
GRID = {"start_lat": 32.2, "step": 0.15, "n_lat": 113, "n_lon": 11, "west_of_coast": 1.6}

# Suitability weights: surface per-species score, and the location forecast score.
SURFACE_WEIGHTS = {"month": 0.5, "lat": 0.3, "mean": 0.6, "max": 0.4, "cut": 0.08}
FORECAST_WEIGHTS = {"month": 0.55, "lat": 0.3, "kg_per_unit": 1080.0, "window_days": 14}
OFFSHORE_BEST_DEG = 0.6
LAT_SCALE_DEG = 8.0


def latitude_band(lat: Column) -> Column:
    out = None
    for bound, name in LATITUDE_BANDS:
        out = F.when(lat < F.lit(bound), F.lit(name)) if out is None else out.when(lat < F.lit(bound), F.lit(name))
    return F.when(lat.isNotNull(), out.otherwise(F.lit(NORTHERN_BAND)))


def coast_segments(knots: DataFrame, bucket_deg: float = 1.0) -> DataFrame:
    """Consecutive knot pairs grouped by latitude bucket, in knot order.

    Each bucket row lists every segment overlapping it; the table is tiny
    (a few rows per degree of coastline) and is broadcast.
    """
    # Consecutive knots meet through an equi-join on the next position in knot order.
    ordered = with_positions(knots.select("knot_ord", "lat", "lon"), "knot_ord", "i")
    a = ordered.select("i", "knot_ord", F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = ordered.select((F.col("i") - 1).alias("i"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    seg = a.join(b, "i").drop("i")
    lo, hi = F.least("lat_a", "lat_b"), F.greatest("lat_a", "lat_b")
    per_bucket = seg.withColumn("bucket", F.explode(F.sequence(F.floor(lo / bucket_deg), F.floor(hi / bucket_deg))))
    return (per_bucket.groupBy("bucket")
            .agg(F.array_sort(F.collect_list(F.struct("knot_ord", "lat_a", "lon_a", "lat_b", "lon_b"))).alias("segs")))


def with_coast_lon(df: DataFrame, knots: DataFrame, lat_col: str = "lat", out_col: str = "coast_lon",
                   bucket_deg: float = 1.0) -> DataFrame:
    """Adds the coastline longitude at each row's latitude.

    The first segment in knot order with ``lat_a ≤ lat ≤ lat_b`` interpolates
    linearly; outside every segment the last knot's longitude applies.
    """
    segs = F.broadcast(coast_segments(knots, bucket_deg))
    last_lon = knots.agg(F.max_by("lon", "knot_ord")).scalar()
    lat = F.col(lat_col)
    keyed = df.withColumn("_bucket", F.floor(lat / bucket_deg))
    joined = keyed.join(segs, keyed["_bucket"] == segs["bucket"], "left")
    hit = F.get(F.filter(F.col("segs"), lambda s: (s["lat_a"] <= lat) & (lat <= s["lat_b"])), 0)
    interp = hit["lon_a"] + (hit["lon_b"] - hit["lon_a"]) * (lat - hit["lat_a"]) / (hit["lat_b"] - hit["lat_a"])
    flat = F.when(hit["lat_b"] == hit["lat_a"], hit["lon_a"]).otherwise(interp)
    return (joined.withColumn(out_col, F.when(hit.isNotNull(), flat).otherwise(last_lon))
            .drop("_bucket", "bucket", "segs"))


def coastal_grid(spark, knots: DataFrame, grid: dict = GRID) -> DataFrame:
    """Offshore points every ``step`` degrees along the coast, for every month.

    Points are computed from their integer indices, never by repeated addition.
    """
    lats = spark.range(grid["n_lat"]).select(
        (F.lit(grid["start_lat"]) + F.col("id").cast("double") * F.lit(grid["step"])).alias("lat"))
    coast = with_coast_lon(lats, knots, "lat", "c")
    pts = (coast.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(grid["n_lon"] - 1))))
           .withColumn("lon", F.col("c") - F.lit(grid["west_of_coast"]) + F.col("j").cast("double") * F.lit(grid["step"]))
           .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    return pts.select(
        F.format_string("%.2f_%.2f_%d", F.col("lat"), F.col("lon"), F.col("month")).alias("tile_id"),
        "lat", "lon", F.col("month").cast("int").alias("month"), (F.col("c") - F.col("lon")).alias("offshore_deg"))


def profile_array(profiles: DataFrame, *more: str) -> Column:
    """All species profiles as one array, sorted by scientific name (a scalar subquery)."""
    return profiles.agg(F.array_sort(F.collect_list(F.struct("sci", "common", "peak_month", "lat_pref", *more)))).scalar()


def months_apart(m: Column, peak: Column) -> Column:
    """Distance of two calendar months, counted around the year."""
    d = F.abs(m - peak)
    return F.least(d, F.lit(12) - d)


def month_term(m: Column, peak: Column) -> Column:
    return F.lit(1.0) - months_apart(m, peak).cast("double") / F.lit(6.0)


def lat_term(lat: Column, pref: Column) -> Column:
    return F.lit(1.0) - F.least(F.abs(lat - pref) / F.lit(LAT_SCALE_DEG), F.lit(1.0))


def offshore_term(offshore_deg: Column) -> Column:
    return F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(offshore_deg - F.lit(OFFSHORE_BEST_DEG)))


def _surface_scores(profiles: Column, lat: Column, m: Column) -> Column:
    return F.transform(profiles, lambda p: F.struct(
        p["sci"].alias("sci"), p["common"].alias("common"),
        clamp01(F.lit(SURFACE_WEIGHTS["month"]) * month_term(m, p["peak_month"])
                + F.lit(SURFACE_WEIGHTS["lat"]) * lat_term(lat, p["lat_pref"])).alias("s")))


def suitability_value(scores: Column, offshore_deg: Column) -> tuple[Column, Column]:
    """Point value from per-species scores, and the first species with the greatest score."""
    n = F.size(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x["s"])
    best = F.array_max(F.transform(scores, lambda x: x["s"]))
    value = clamp01(F.lit(SURFACE_WEIGHTS["mean"]) * F.try_divide(total, n) + F.lit(SURFACE_WEIGHTS["max"]) * best) \
        * offshore_term(offshore_deg)
    top = F.get(F.filter(scores, lambda x: x["s"] == best), 0)["common"]
    return value, top


def suitability_surface(grid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly suitability of each grid point and its best species; values below 0.08 dropped."""
    scores = _surface_scores(F.col("profiles"), F.col("lat"), F.col("month"))
    value, top = suitability_value(F.col("scores"), F.col("offshore_deg"))
    return (grid.withColumn("profiles", profile_array(profiles)).withColumn("scores", scores)
            .select("tile_id", "lat", "lon", "month", value.alias("value"),
                    F.lit(None).cast("double").alias("confidence"), top.alias("top_species"))
            .where(F.col("value") >= F.lit(SURFACE_WEIGHTS["cut"])))


LOCATION_FORECAST_COLUMNS = ["request_id", "rank", "sci", "common", "score", "kg", "level", "band", "overall",
                             "top_species", "window_start", "window_end"]


def location_forecast(requests: DataFrame, profiles: DataFrame, knots: DataFrame) -> DataFrame:
    """Per request, every profiled species ranked by estimated catch weight in the trip month.

    Besides ``LOCATION_FORECAST_COLUMNS`` the rows carry ``lag_weeks`` and
    ``months_off``, the months between the trip and the species' peak.
    """
    start = parse_iso_date(F.col("start_date"))
    base = (requests.select("request_id", "lat", "lon", start.alias("start"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("start").isNotNull())
            .withColumns({"m": F.month("start"), "y": F.year("start")}))
    base = with_coast_lon(base, knots, "lat", "coast_lon").withColumn("profiles", profile_array(profiles, "lag_weeks"))
    profs = F.col("profiles")
    lat, m = F.col("lat"), F.col("m")
    per_species = F.transform(profs, lambda p: F.struct(
        p["sci"].alias("sci"), p["common"].alias("common"),
        clamp01(F.lit(FORECAST_WEIGHTS["month"]) * month_term(m, p["peak_month"])
                + F.lit(FORECAST_WEIGHTS["lat"]) * lat_term(lat, p["lat_pref"])).alias("score"),
        p["lag_weeks"].alias("lag_weeks"), months_apart(m, p["peak_month"]).alias("months_off")))
    with_kg = F.transform(per_species, lambda x: F.struct(
        x["sci"].alias("sci"), x["common"].alias("common"), x["score"].alias("score"),
        F.round(x["score"] * F.lit(FORECAST_WEIGHTS["kg_per_unit"]), 0).cast("long").alias("kg"),
        x["lag_weeks"].alias("lag_weeks"), x["months_off"].alias("months_off")))
    ordered = F.array_sort(with_kg, lambda a, b: F.when(a["kg"] > b["kg"], F.lit(-1)).when(a["kg"] < b["kg"], F.lit(1))
                           .when(a["sci"] < b["sci"], F.lit(-1)).when(a["sci"] > b["sci"], F.lit(1))
                           .otherwise(F.lit(0)))
    value, _ = suitability_value(_surface_scores(profs, lat, m), F.col("coast_lon") - F.col("lon"))
    window_start = F.make_date(F.col("y"), F.col("m"), F.lit(1))
    rows = (base.withColumns({"ranked": ordered, "overall": threshold_label(value, "forecast")})
            .select("request_id", "overall", latitude_band(lat).alias("band"),
                    F.get(F.col("ranked"), 0)["common"].alias("top_species"),
                    window_start.alias("window_start"),
                    F.date_add(window_start, FORECAST_WEIGHTS["window_days"]).alias("window_end"),
                    F.posexplode("ranked").alias("r", "e")))
    return rows.select("request_id", (F.col("r") + 1).cast("int").alias("rank"), F.col("e.sci").alias("sci"),
                       F.col("e.common").alias("common"), F.col("e.score").alias("score"), F.col("e.kg").alias("kg"),
                       threshold_label(F.col("e.score"), "forecast").alias("level"), "band", "overall",
                       "top_species", "window_start", "window_end", "e.lag_weeks", "e.months_off")


# A forecast score strictly above each bound gives that larvae signal, else a weak one.
SIGNALS = ((0.6, "strong"), (0.35, "moderate"))


def location_explanations(forecast: DataFrame) -> DataFrame:
    """Each row of ``location_forecast`` in words: signal, its age, and the season."""
    signal = F.when(F.col("score") > SIGNALS[0][0], SIGNALS[0][1]).when(F.col("score") > SIGNALS[1][0], SIGNALS[1][1]).otherwise("weak")
    season = F.when(F.col("months_off") < 2, "near-peak").otherwise("off-peak")
    name, weeks = F.coalesce("common", "sci"), F.coalesce(F.col("lag_weeks").cast("string"), F.lit("several"))
    text = (F.when(F.col("signal") == "strong", F.format_string("Many %s larvae were seen here %s weeks earlier, so a good catch is likely.", name, weeks))
            .when(F.col("signal") == "moderate", F.format_string("Some larvae were seen %s weeks earlier, and the trip falls in the %s season.", weeks, "season"))
            .otherwise(F.format_string("Few signs of %s here at this time: better not to plan a trip for it.", name)))
    return (forecast.withColumns({"signal": signal, "season": season})
            .select("request_id", "rank", "sci", "signal", "season", text.alias("explanation")))
