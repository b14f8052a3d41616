"""Repair of tow positions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from driftgrid.operators import positions

TOWS = "sample_id long, station_id string, latitude double, longitude double"


def test_middle_values_equal_sorting(spark):
    rng = random.Random(4)
    rows = [("busy", round(rng.gauss(33.48, 0.02), 5)) for _ in range(3001)]
    rows += [(f"s{i % 40}", rng.choice([-33.5, 0.0, 0.05, 0.1, 12.00001, 12.00002, rng.uniform(-90, 90)])) for i in range(400)]
    values = defaultdict(list)
    for key, v in rows:
        values[key].append(v)
    found = positions.middle_values(spark.createDataFrame(rows, "key string, v double"), ["key"], "v").collect()
    assert {r.key: (r.middle, r.rows) for r in found} == {k: (sorted(v)[(len(v) - 1) // 2], len(v)) for k, v in values.items()}


def test_positions_are_repaired_from_the_station(spark):
    rows = [
        (1, "A", 33.0, -118.0), (2, "A", 33.1, -118.1), (3, "A", 33.0, -118.0), (3, "A", 33.0, -118.0),
        (4, "A", 33.0, 118.0), (5, "A", None, None), (6, "A", 0.0, 0.0), (7, "A", float("nan"), -118.0),
        (8, "B", 40.0, -124.0), (9, "B", 10.0, 10.0), (10, "B", None, None), (11, "a", 95.0, -118.0),
    ]
    found = {r.sample_id: r for r in positions.repaired_positions(spark.createDataFrame(rows, TOWS)).collect()}
    assert sorted(found) == list(range(1, 12))
    assert {i: r.source for i, r in found.items()} == {
        1: "own", 2: "own", 3: "own", 4: "station", 5: "station", 6: "station", 7: "station", 8: "own", 9: "own", 10: "none", 11: "none"}
    # The longitudes -118.1, -118.0, -118.0 and 118.0 have the lower middle value -118.0.
    assert {(found[i].latitude, found[i].longitude) for i in (4, 5, 6, 7)} == {(33.0, -118.0)}
    assert (found[2].latitude, found[2].longitude) == (33.1, -118.1)
    assert (found[10].latitude, found[11].longitude, found[11].old_latitude) == (None, None, 95.0)


def test_no_tows(spark):
    assert positions.repaired_positions(spark.createDataFrame([], TOWS)).count() == 0
