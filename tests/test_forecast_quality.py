"""Calibration, backtests, explanations, name lookup and forecasts stored as files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from driftgrid.operators import accuracy, model
from driftgrid.plans import forecast, observations, planner, surface
from driftgrid.sources.tables import read_catch_csv


def test_yearly_scores_match_all_pairs(spark):
    made_up = [(2030, 0.2, 0), (2030, 0.2, 1), (2030, 0.7, 1), (2030, 0.9, 0), (2030, 0.9, 1), (2031, 0.4, 1)]
    got = {r.year: r for r in accuracy.yearly_scores(spark.createDataFrame(made_up, "year int, probability double, high_catch int")).collect()}
    high, low = ([p for y, p, h in made_up if y == 2030 and h == want] for want in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in high for b in low)
    assert got[2030].auc == pytest.approx(won / (len(high) * len(low)))
    assert got[2030].brier == pytest.approx(sum((p - h) ** 2 for y, p, h in made_up if y == 2030) / 5)
    assert got[2031].auc is None and got[2031].pairs == 1


def test_confidence_bands(spark):
    rows = spark.createDataFrame([(0.0,), (0.0999,), (0.1,), (0.3,), (0.6,), (0.7,), (0.9,), (1.0,)], "confidence double")
    assert [r.band for r in accuracy.with_bands(rows).collect()] == [0, 0, 1, 3, 6, 7, 9, 9]


def test_accuracy_report_follows_from_its_rows(spark, small_dir, out_dir):
    rows = forecast.cell_forecast_accuracy(spark, small_dir, out_dir, model.MinMaxScorer()).toPandas()
    assert len(rows) and not rows.duplicated(["region_id", "month"]).any()
    for _, band in rows.groupby("band"):
        assert (band.band_rows == len(band)).all()
        assert band.band_observed.iloc[0] == pytest.approx(band.high_catch.mean())
        assert band.band_confidence.iloc[0] == pytest.approx(band.confidence.mean())


def test_backtest_thresholds_know_earlier_years_only(spark, small_dir, out_dir):
    rows = forecast.forecast_backtest(spark, small_dir, out_dir, model.MinMaxScorer()).toPandas()
    pairs = observations.lagged_join(spark, small_dir).withColumn("year", F.year(F.add_months("month", 2))).toPandas()
    assert len(rows) == (pairs.year > pairs.year.min()).sum()
    for year, part in rows.groupby("year"):
        assert part.threshold.iloc[0] == pytest.approx(pairs[pairs.year < year].catch_avg.median())
        assert (part.high_catch == (part.catch_avg > part.threshold)).all()


def test_upcoming_months_have_no_catch_yet(spark, small_dir, out_dir):
    rows = forecast.upcoming_forecast(spark, small_dir, out_dir, model.MinMaxScorer())
    last = observations.monthly_outcome(spark, small_dir).agg(F.max("month")).first()[0]
    signal = observations.monthly_signal(spark, small_dir).where("larvae_density is not null")
    assert rows.count() == signal.where(F.add_months("month", 2) > F.lit(last)).count() > 0


def test_explanations_name_what_they_judge(spark, small_dir):
    rows = surface.location_explanations(spark, small_dir).join(surface.location_forecast(spark, small_dir), ["request_id", "rank", "sci"])
    for r in rows.collect():
        assert r.signal == ("strong" if r.score > 0.6 else "moderate" if r.score > 0.35 else "weak")
        assert (r.season if r.signal == "moderate" else r.common) in r.explanation


HEADER = ("cruise,ship,date,time_PDT,datetime_UTC,set,Latitude,Longitude,state,gearType,itisTSN,"
          "scientificName,totalNumber,totalWeightkg\n")


def test_sheets_keep_quoted_text_and_repeats_count_once(spark, out_dir):
    # Made-up catch sheets: quoted names, an empty text, a repeated line and a missing position.
    line = '203001,QQ,01/05/30,03:20:00 PM,2030-01-05T22:20:00.5Z,{},{},-120.75,California,purseseine,1,"{}",{},NA\n'
    for name, lines in {"a": [line.format(1, 34.5, 'Clupea ""x"", y\r\nz ', '""')] * 2, "b": [line.format(2, "NA", "Gadus", 3)]}.items():
        with open(os.path.join(out_dir, f"{name}.csv"), "w", newline="") as fh:
            fh.write(HEADER + "".join(lines))
    row, = observations.catch_sheets_from_csv(spark, out_dir, f"{out_dir}-out").collect()
    assert row.species == 'Clupea "x", y\r\nz ' and row.total_raw == "" and row.count_status == "missing"
    assert spark.read.parquet(f"{out_dir}-out/quarantine").first().reason == "missing_position"


def test_damaged_sheets_fail(spark, out_dir):
    path = os.path.join(out_dir, "short.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "203001,QQ,01/05/30\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_catch_csv(spark, path).collect()


def test_damaged_and_missing_stores_give_no_rows(spark, out_dir):
    good = '{"row_ord": 1, "lat": 32.5, "lon": -117.5, "species": "Gadus alter", "confidence": 0.5}\n{"row_ord": 2}\n'
    for store, text in {"good": good, "damaged": good + '{"row_ord": 3, "la'}.items():
        os.mkdir(f"{out_dir}/{store}")
        with open(f"{out_dir}/{store}/part.json", "w") as fh:
            fh.write(text)
    stores = {s: f"{out_dir}/{s}" for s in ("good", "damaged", "absent")}
    row, = planner.stored_forecasts_from_json(spark, stores, f"{out_dir}/out").collect()
    assert (row.store, row.species, row.pred) == ("good", ["Gadus alter"], 0.5)
    report = {r.store: (r.state, r.skipped) for r in spark.read.json(f"{out_dir}/out/report").collect()}
    assert report == {"good": ("ok", 1), "damaged": ("damaged", 0), "absent": ("missing", 0)}
