"""Forecasts of haul weights: a rule planted in made-up hauls, exact repeats, and laws over stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from driftgrid.operators import weights
from driftgrid.plans import forecast

SEEN = "region_id string, lat_bin double, lon_bin double, month date, species string, larvae_density double, weight_kg double"
UPCOMING = "region_id string, lat_bin double, lon_bin double, month date, fish_month date, larvae_density double"


def hauls(months):
    """Big fish weigh ten times as much as small ones, and dense larvae double the weight."""
    for i in range(months):
        month = dt.date(2020 + i // 12, 1 + i % 12, 1)
        for cell in range(6):
            density = float((i + cell) % 2 * 50)
            for species, usual in (("big", 100.0), ("small", 10.0)):
                yield (f"c{cell}", 30.0 + cell, -120.0, month, species, density, usual * (2 if density else 1))


def test_planted_rule_is_learned_and_tested(spark):
    late = ("c0", 30.0, -120.0, dt.date(2023, 12, 1), "late", 50.0, 5.0)
    seen = spark.createDataFrame([*hauls(48), late], SEEN)
    months = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    upcoming = spark.createDataFrame([("c1", 31.0, -120.0, *months, 50.0), ("c2", 32.0, -120.0, *months, 0.0), ("c9", 39.0, -120.0, *months, 0.0)], UPCOMING)
    found = {(r.region_id, r.species): r for r in weights.weight_forecast(seen, upcoming).collect()}
    assert set(found) == {(c, s) for c in ("c1", "c2") for s in ("big", "small")}
    for (cell, species), r in found.items():
        expected = (100 if species == "big" else 10) * (2 if cell == "c1" else 1)
        assert r.weight_kg == pytest.approx(expected, rel=0.25)
        assert r.tested == 72 and r.error < r.plain_error
        assert r.plain_error == pytest.approx(50 if species == "big" else 5)
    at_c0 = spark.createDataFrame([("c0", 30.0, -120.0, *months, 50.0)], UPCOMING)
    only_late = {r.species: r for r in weights.weight_forecast(seen, at_c0).collect()}["late"]
    assert (only_late.tested, only_late.error, only_late.plain_error) == (0, None, None)


def test_nothing_seen_gives_no_forecast(spark):
    upcoming = spark.createDataFrame([("c1", 31.0, -120.0, dt.date(2023, 12, 1), dt.date(2024, 2, 1), 50.0)], UPCOMING)
    assert weights.weight_forecast(spark.createDataFrame([], SEEN), upcoming).count() == 0


def test_one_seed_gives_the_same_forecast_on_any_layout(spark, small_dir, out_dir):
    first = forecast.catch_weight_forecast(spark, small_dir, f"{out_dir}/a").collect()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = forecast.catch_weight_forecast(spark, small_dir, f"{out_dir}/b").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert first and sorted(first) == sorted(second)
    assert len({(r.region_id, r.month, r.species) for r in first}) == len(first)
    assert all(r.weight_kg >= 0 and r.species == r.species.strip().lower() for r in first)
