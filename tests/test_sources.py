"""Readers and writers: CSV catch sheets, JSON forecast records, JSON arrays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from driftgrid.plans.planner import load_forecast_records
from driftgrid.sources import schemas
from driftgrid.sources.tables import read_catch_csv, read_forecast_json
from driftgrid.streaming.series import MonthlySeriesStore


def test_catch_csv_na_markers(spark, out_dir):
    path = os.path.join(out_dir, "catch.csv")
    # A made-up catch sheet with NA markers in both count columns.
    with open(path, "w") as fh:
        fh.write("cruise,ship,date,time_PDT,datetime_UTC,set,Latitude,Longitude,state,gearType,itisTSN,"
                 "scientificName,totalNumber,totalWeightkg\n")
        fh.write("203001,QQ,01/05/30,03:20:00 PM,2030-01-05T22:20:00,1,34.5,-120.75,California,"
                 "purseseine,161729,Sardinops sagax,12,NA\n")
        fh.write("203001,ZZ,01/06/30,08:40:00 AM,2030-01-06T15:40:00,2,46.25,-124.5,Washington,"
                 "purseseine,161827,Engraulis mordax,NA,3.5\n")
    rows = read_catch_csv(spark, path).orderBy("set").collect()
    assert rows[0].totalNumber == "12" and rows[0].totalWeightkg == "NA"
    assert rows[1].totalNumber == "NA" and rows[1].totalWeightkg == "3.5"
    assert rows[0].Latitude == 34.5 and rows[1].set == 2


def test_forecast_json_scalar_or_list_species(spark, out_dir):
    path = os.path.join(out_dir, "records.json")
    with open(path, "w") as fh:
        fh.write('[{"row_ord": 1, "region_id": "32.5_-117.5", "lat": 32.5, "lon": -117.5, '
                 '"species": ["Sardinops sagax", "Engraulis mordax"], "fish_month_str": "June", "confidence": 0.9},\n'
                 ' {"row_ord": 2, "region_id": "33.0_-118.0", "lat": 33.0, "lon": -118.0, '
                 '"species": "Scomber japonicus", "yield": "medium", "pred_prob_y": null},\n'
                 ' {"row_ord": 3, "region_id": "bad", "lat": null, "lon": null}]\n')
    got = {r.row_ord: r for r in read_forecast_json(spark, path).collect()}
    assert got[1].species == ["Sardinops sagax", "Engraulis mordax"]
    assert got[2].species == ["Scomber japonicus"]
    assert got[3].species is None
    missing = read_forecast_json(spark, os.path.join(out_dir, "absent.json"))
    assert missing.count() == 0 and missing.schema == schemas.FORECAST_RECORDS


def test_missing_forecast_source_gives_no_rows(spark, out_dir):
    records, skipped = load_forecast_records(spark, os.path.join(out_dir, "nothing-here"))
    assert records.count() == 0 and skipped.first()["read"] == 0


def test_json_lines_are_read_whole_or_not_at_all(spark, out_dir):
    path = os.path.join(out_dir, "lines")
    os.mkdir(path)
    for part in range(2):
        with open(os.path.join(path, f"part-{part}.json"), "w") as fh:
            fh.writelines(f'{{"row_ord": {part * 10 + i}, "species": "Sardinops sagax"}}\n' for i in range(10))
    assert read_forecast_json(spark, path).count() == 20
    with open(os.path.join(path, "part-1.json"), "a") as fh:
        fh.write('{"row_ord": 99, "spec')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_forecast_json(spark, path).collect()


def test_a_damaged_source_gives_no_rows_and_a_report(spark, out_dir):
    path = os.path.join(out_dir, "records")
    spark.createDataFrame([(i,) for i in range(8)], "row_ord long").repartition(2).write.parquet(path)
    with open(os.path.join(path, "part-damaged.parquet"), "w") as fh:
        fh.write("not a table")
    records, report = load_forecast_records(spark, path)
    assert records.collect() == [] and report.first().asDict() == {"state": "damaged", "skipped": 0, "read": 0}


def test_unreadable_manifest_is_not_an_empty_store(spark, out_dir):
    store = MonthlySeriesStore(spark, out_dir)
    assert store.series().count() == 0
    os.mkdir(os.path.join(out_dir, "manifest"))
    with open(os.path.join(out_dir, "manifest", "part-0.parquet"), "w") as fh:
        fh.write("not a table")
    with pytest.raises(Exception):
        store.series()


def test_a_merge_reads_its_tows_once(spark, out_dir):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda i: read.add(1) or i, "long")
    tows = spark.range(40).select(seen("id").alias("sample_id"), F.expr("timestamp'2020-01-05 00:00:00' time"), F.expr("33D latitude"),
                                  F.expr("-118D longitude"), F.expr("double(id) larvae_count"))
    store = MonthlySeriesStore(spark, out_dir)
    store.merge(tows)
    assert read.value == 40 and [(r.larvae_density, r.n_samples) for r in store.series().collect()] == [(19.5, 40)]


def test_intermediate_copies_are_removed(spark, out_dir):
    from driftgrid import session

    copy = session.checkpointed(spark.range(5))
    path = copy.inputFiles()[0].removeprefix("file:")
    assert copy.count() == 5 and os.path.exists(path)
    spark.range(3).write.parquet(f"{out_dir}/result")
    assert session.remove_copies(spark) >= 1 and session.remove_copies(spark) == 0
    assert not os.path.exists(path) and spark.read.parquet(f"{out_dir}/result").count() == 3
