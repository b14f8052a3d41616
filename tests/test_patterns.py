"""Itineraries, fishing grounds, species caught together, shifts and quantiles against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from driftgrid.operators import baskets, density, hotspots, itineraries, quantiles
from driftgrid.plans import catch, density as density_jobs


def greatest_total(windows):
    """By trying every set of windows."""
    best = 0.0
    for n in range(1, len(windows) + 1):
        for some in itertools.combinations(sorted(windows), n):
            if all(a[1] < b[0] for a, b in itertools.pairwise(some)):
                best = max(best, sum(w[2] for w in some))
    return best


def test_best_sets_equal_trying_all():
    rng = random.Random(1)
    for _ in range(300):
        windows = [(a, a + rng.randint(0, 6), rng.randint(1, 9) / 4) for a in (rng.randint(0, 14) for _ in range(rng.randint(0, 8)))]
        chosen = [windows[i] for i in itineraries.best_set(*(list(c) for c in zip(*windows, strict=True)))] if windows else []
        assert all(a[1] < b[0] for a, b in itertools.pairwise(chosen))
        assert sum(w[2] for w in chosen) == greatest_total(windows)


def km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in pos) for pos in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_hotspots(hauls):
    """Hotspot number and density of each haul, by comparing all pairs."""
    counts = sorted(h[2] for h in hauls.values())
    n = len(counts)
    middle = (counts[(n - 1) // 2] + counts[n // 2]) / 2
    good = {k: h for k, h in hauls.items() if h[2] > middle}
    near = {a: [b for b in good if km(good[a][:2], good[b][:2]) <= 10] for a in good}
    usual = sum(map(len, near.values())) / max(len(good), 1)
    dense = {k for k in good if len(near[k]) > 1.5 * usual}
    spot = {}
    for k in sorted(dense):
        todo = [] if k in spot else [k]
        while todo:
            at = todo.pop()
            if at not in spot:
                spot[at] = k
                todo += [b for b in near[at] if b in dense]
    for k in good.keys() - dense:
        beside = [(km(good[k][:2], good[b][:2]), b) for b in near[k] if b in dense]
        if beside:
            spot[k] = spot[min(beside)[1]]
    members = defaultdict(list)
    for k, root in spot.items():
        members[root].append(k)
    ranked = sorted(members.values(), key=lambda m: (-len(m), min(m)))
    return {k: (i, len(m), k in dense) for i, m in enumerate(ranked, 1) for k in m}


def test_hotspots_equal_all_pairs(spark):
    rng = random.Random(4)
    centres = [(33.0, -118.0, 40), (34.5, -120.5, 25), (33.3, -118.25, 15)]
    rows = [("s1", i, rng.gauss(lat, 0.05), rng.gauss(lon, 0.05), float(rng.randint(50, 900))) for lat, lon, n in centres for i in range(1000 * n, 1000 * n + n)]
    rows += [("s2", i, rng.uniform(32, 36), rng.uniform(-122, -117), float(rng.randint(0, 120))) for i in range(90)] + [("s3", 1, 33.0, -118.0, None)]
    df = spark.createDataFrame(rows, "ship string, set int, lat double, lon double, total_number double")
    found, spots = hotspots.hotspots(df)
    expected = plain_hotspots({(s, i): (a, b, c) for s, i, a, b, c in rows if c is not None})
    assert {(r.ship, r.set): (r.hotspot, r.hotspot_hauls, r.dense) for r in found.collect()} == expected and len(expected) > 30
    assert sorted(r.hotspot for r in spots.collect()) == sorted({i for i, *_ in expected.values()})
    assert hotspots.hotspots(df.limit(0))[0].collect() == []


def test_hotspots_store_no_pairs_of_neighbours(spark, monkeypatch):
    """Hauls that all lie in one place are stored once each, however many neighbours they have."""
    stored, keep = [], hotspots.checkpointed
    monkeypatch.setattr(hotspots, "checkpointed", lambda df: stored.append(keep(df)) or stored[-1])
    df = spark.range(600).selectExpr("'s' ship", "int(id) set", "33 + id % 200 / 1e4 lat", "-118D lon", "double(id) total_number")
    lone = spark.range(900).selectExpr("'t' ship", "int(id) set", "-40 + id / 10 lat", "20D lon", "double(id) total_number")
    found, _ = hotspots.hotspots(df.unionByName(lone))
    assert found.count() > 200 and max(s.count() for s in stored) <= 1500


def test_species_caught_together_equal_counting_all_sets(spark):
    rng = random.Random(5)
    rows = [("s", h, rng.choice([n, f" {n.upper()} "]), rng.choice([None, 0.0, 3.0, 9.0])) for h in range(150) for n in rng.sample(["anchovy", "sardine", "squid", "hake", "smelt", "eulachon"], rng.randint(1, 5))]
    held = defaultdict(set)
    for _, h, name, n in rows:
        if n != 0:
            held[h].add(name.strip().lower())
    sets = Counter(frozenset(c) for h in held.values() for k in range(1, 6) for c in itertools.combinations(h, k))
    need, total = max(3, math.ceil(len(held) / 100)), len(held)
    expected = {(tuple(sorted(s - {x})), x): (n, n / total, n / sets[s - {x}], n / sets[s - {x}] / (sets[frozenset([x])] / total)) for s, n in sets.items() if len(s) > 1 and n >= need for x in s}
    df = spark.createDataFrame(rows, "ship string, set int, scientificName string, lenient double")
    found = {(tuple(r.given), r.species): (r.hauls, r.support, r.confidence, r.lift) for r in baskets.caught_together(baskets.baskets(df)).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)
    assert baskets.caught_together(baskets.baskets(df.limit(0))).collect() == []


def test_shifts_follow_the_running_sums(spark, small_dir):
    signal = density_jobs._signal(spark, small_dir).where("larvae_density is not null")
    series = defaultdict(list)
    for r in signal.collect():
        series[r.region_id].append((r.month, math.log1p(max(r.larvae_density, 0.0))))
    found = {(r.region_id, r.month): r for r in density.density_shifts(signal).collect()}
    assert len(found) == sum(len(s) for s in series.values() if len(s) >= 24) > 0
    for cell, months in series.items():
        if len(months) < 24:
            continue
        usual = defaultdict(list)
        for month, x in months:
            usual[month.month].append(x)
        left = {m: x - sum(usual[m.month]) / len(usual[m.month]) for m, x in months}
        spread = math.sqrt(sum(r * r for r in left.values()) / len(left))
        up = down = 0.0
        for month in sorted(left):
            z = left[month] / spread if spread >= 1e-6 else 0.0
            up, down = max(0.0, up + z - 0.5), max(0.0, down - z - 0.5)
            shift = "up" if up > 4 else "down" if down > 4 else None
            row = found[cell, month]
            assert (row.z, row.up, row.down) == pytest.approx((z, up, down), abs=1e-6) and row.shift == shift
            up, down = (0.0, 0.0) if shift else (up, down)


def test_trend_probabilities_follow_the_normal_distribution(spark):
    z = [0.0, 0.3, -1.0, 1.96, 2.5758, -4.0]
    rows = spark.createDataFrame([(x,) for x in z], "z double").select("z", density._normal_tail(F.col("z")).alias("p")).collect()
    assert all(abs(r.p - math.erfc(abs(r.z) / math.sqrt(2))) < 1e-6 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_lie_within_the_allowed_error(spark, data_root, out_dir, folder):
    data_dir = f"{data_root}/{folder}"
    numbers = defaultdict(list)
    for r in catch._clean_catch(spark, data_dir).where("total_number is not null").select(F.lower(F.trim("species")).alias("s"), F.date_format("ts", "yyyy-MM").alias("m"), "total_number").collect():
        year, month = map(int, r.m.split("-"))
        numbers[r.s, 12 * year + month - 1].append(r.total_number)
    months = [m for _, m in numbers]
    found = {(r.species, 12 * r.end_month.year + r.end_month.month - 1): r for r in catch.catch_quantiles(spark, data_dir, out_dir).collect()}
    expected = {(s, e) for s, m in numbers for e in range(m, m + 12) if min(months) <= e <= max(months)}
    assert found.keys() == expected
    for (species, end), r in found.items():
        own = [x for m in range(end - 11, end + 1) for x in numbers.get((species, m), [])]
        assert r.n == len(own) and r.q10 <= r.q50 <= r.q90
        for q, x in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert x in own and sum(y < x for y in own) <= (q + 0.02) * len(own) and sum(y <= x for y in own) >= (q - 0.02) * len(own)


def test_summaries_merge_in_any_order(spark):
    rows = [("Squid ", dt.datetime(2024, 1 + i % 6, 2), float(i * i % 97)) for i in range(600)]
    df = spark.createDataFrame(rows, "species string, ts timestamp, total_number double")
    summaries = quantiles.monthly_summaries(df)
    last = F.lit("2024-06-01").cast("date")
    ask = lambda s: [tuple(r) for r in quantiles.period_quantiles(s, last, last).select("species", "n", "q10", "q50", "q90").collect()]
    assert ask(summaries) == ask(summaries.orderBy(F.desc("month"))) and ask(summaries)[0][:2] == ("squid", 600)
