"""Trip itineraries: the zone forecasts one after another that promise the most.

A trip's forecasts are windows with a value, its expected yield, and an itinerary
is a set of windows that share no day. Trips with the same dates, filter and zone
have the same best itinerary, so it is found once for all of them. Of windows with
equal ends only the most valuable matters. What is left for one trip is bounded by
the calendar, however many zones there are, and a classic recurrence over the
windows in order of their ends finds the best set.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgrid.operators.spatial import is_small
from driftgrid.operators.zones import SCOPED_BROADCAST_ROWS, bucketed_overlaps

WINDOW = ["window_start", "window_end"]
FORECAST = ["zone_id", "pos", "species", "expected"]
SIGNATURE = ["start", "end", "zone", "filter"]


def best_set(starts: list[int], ends: list[int], values: list[float]) -> list[int]:
    """Indexes, in order, of the windows with the greatest total value that share no day."""
    order = sorted(range(len(ends)), key=lambda i: ends[i])
    closed, totals, before = [ends[i] for i in order], [0.0], []
    for n, i in enumerate(order):
        before.append(bisect_left(closed, starts[i], 0, n))
        totals.append(max(totals[-1], totals[before[-1]] + values[i]))
    chosen, n = [], len(order)
    while n:
        if totals[n] > totals[n - 1]:
            chosen.append(order[n - 1])
            n = before[n - 1]
        else:
            n -= 1
    return chosen[::-1]


def _best_sets(starts: Column, ends: Column, values: Column) -> Column:
    @F.pandas_udf("array<int>")
    def of(starts: pd.Series, ends: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([best_set(list(a), list(b), list(v)) for a, b, v in zip(starts, ends, values, strict=True)])

    return of(starts, ends, values)


def _leading(rows: DataFrame, *keys: str) -> DataFrame:
    """The most valuable forecast of each key and window, ties by zone and position."""
    rest = [c for c in FORECAST if c not in keys]
    best = F.min_by(F.struct(*rest), F.struct(-F.col("expected"), F.col("zone_id"), F.col("pos")))
    return rows.groupBy(*keys, *WINDOW).agg(best.alias("b")).select(*keys, *WINDOW, *[F.col(f"b.{c}").alias(c) for c in rest])


def itineraries(trips: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per request and stop, with the ``total`` of the request's itinerary.

    ``trips`` has the columns of ``zones.trip_windows``, ``flat`` those of
    ``zones.zone_forecasts_flat``. A non-empty filter keeps exact names only.
    Forecasts without a value or with swapped dates are left out.
    """
    names = F.array_sort(F.coalesce("species_filter", F.array().cast("array<string>")))
    signed = trips.select("request_id", "start", "end", F.when(F.col("known"), F.col("zone_id")).alias("zone"), names.alias("filter"))
    signatures = signed.select(*SIGNATURE).distinct()
    wanted = (F.size("filter") == 0) | F.array_contains("filter", F.col("species"))
    valued = flat.withColumn("expected", F.col("yield") * F.col("confidence")).where("expected > 0 and window_start <= window_end")
    valued = valued.select(*FORECAST, *WINDOW)

    anywhere = signatures.where("zone is null")
    near = bucketed_overlaps(anywhere.select("start", "end").distinct(), _leading(valued, "species"))
    free = anywhere.join(near, ["start", "end"]).where(wanted)
    side = F.broadcast(valued) if is_small(valued, SCOPED_BROADCAST_ROWS) else valued
    within = (F.col("window_end") >= F.col("start")) & (F.col("window_start") <= F.col("end"))
    scoped = signatures.join(side, F.col("zone") == F.col("zone_id")).where(wanted & within)

    choices = _leading(free.unionByName(scoped), *SIGNATURE)
    gathered = choices.groupBy(*SIGNATURE).agg(F.collect_list(F.struct(*WINDOW, *FORECAST)).alias("all"))
    days = lambda c: F.transform("all", lambda w: F.unix_date(w[c]))
    picked = gathered.withColumn("picked", _best_sets(days("window_start"), days("window_end"), F.col("all.expected")))
    stops = picked.withColumn("stops", F.transform("picked", lambda i: F.get("all", i)))
    total = F.aggregate("stops.expected", F.lit(0.0), lambda a, x: a + x)
    stops = stops.select(*[F.col(c).alias(f"s_{c}") for c in SIGNATURE], "stops", total.alias("total"))
    same = [F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in SIGNATURE]
    rows = signed.join(stops, same).select("request_id", F.posexplode("stops").alias("stop", "s"), "total")
    return rows.select("request_id", (F.col("stop") + 1).alias("stop"), "s.zone_id", F.col("s.pos").cast("int").alias("pos"), "s.species", *[f"s.{c}" for c in WINDOW], "s.expected", "total")
