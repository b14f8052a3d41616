"""Saved trips beside new forecasts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from driftgrid.operators import trip_changes

ITEMS = "user_id long, position int, zone_id string, species string, yield double, confidence double"
FORECASTS = "zone_id string, species_key string, name string, yield double, confidence double, peak_month string, window_start date, window_end date"
MAY = ("May", dt.date(2026, 5, 1), dt.date(2026, 5, 31))
JUNE = ("June", dt.date(2026, 6, 1), dt.date(2026, 6, 30))


def test_changes_and_notices(spark):
    items = spark.createDataFrame([
        (1, 1, "Z1", " Dawn SALMON ", 0.5, 0.5), (1, 2, "Z1", "Shore Hake", 0.5, 0.5), (1, 3, "Z2", "Dawn Salmon", 0.5, 0.5),
        (2, 1, "Z1", "Opal Squid", 0.5, 0.5), (2, 2, "Z1", "Shore Hake", None, 0.5), (3, 1, "Z1", None, 0.5, 0.5)], ITEMS)
    forecasts = spark.createDataFrame([
        ("Z1", "b", "dawn salmon", 0.5, 1.0, *MAY), ("Z1", "a", "Dawn Salmon", 1.0, 0.5, *JUNE), ("Z1", "c", "Dawn Salmon", None, 1.0, *MAY),
        ("Z1", "d", "Shore Hake ", 0.5, 0.25, *MAY), ("Z1", "e", "Opal Squid", 0.25, 1.0, *MAY)], FORECASTS)
    changes = trip_changes.trip_changes(items, forecasts)
    found = {(r.user_id, r.position): (r.status, r.expected_now, r.peak_month) for r in changes.collect()}
    assert found == {
        (1, 1): ("better", 0.5, "June"), (1, 2): ("worse", 0.125, "May"), (1, 3): ("gone", None, None),
        (2, 1): ("same", 0.25, "May"), (2, 2): (None, 0.125, "May"), (3, 1): ("gone", None, None)}
    told = {r.user_id: r for r in trip_changes.notices(changes).collect()}
    assert sorted(told) == [1, 3] and told[1].changed == 3
    lines = told[1].notice.split("\n")
    assert lines[0].endswith("in zone Z1: better, expected yield 25% before, 50% now, best in June")
    assert lines[2] == "Dawn Salmon in zone Z2: no longer forecast"
