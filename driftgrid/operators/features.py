"""Gridded features: monthly series, cell means, species ranks and seasonality.

Every aggregate is a plain ``groupBy`` so Spark combines map-side before the
shuffle; a hot station or cell therefore costs one partial row per task, not
one task holding all of its rows. Cells are grouped on their numeric bins and
the text key is built after the aggregate, on far fewer rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from driftgrid.functions.dates import month_name, month_start
from driftgrid.functions.grid import cell_key, grid_bin
from driftgrid.functions.text import nan_to_null, parse_decimal
from driftgrid.operators.ingest import located_catch, located_samples
from driftgrid.session import checkpointed

SIGNAL_COLUMNS = ["region_id", "lat_bin", "lon_bin", "month", "larvae_density", "n_samples"]


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("region_id", cell_key(F.col("lat_bin"), F.col("lon_bin")))


def grid_assign(larvae: DataFrame) -> DataFrame:
    """Each usable tow with its month and its cell on both grids."""
    lat, lon = F.col("latitude"), F.col("longitude")
    a_lat, a_lon = grid_bin(lat, "round"), grid_bin(lon, "round")
    b_lat, b_lon = grid_bin(lat, "floor"), grid_bin(lon, "floor")
    return located_samples(larvae).select(
        "sample_id", month_start(F.col("time")).alias("month"),
        a_lat.alias("a_lat"), a_lon.alias("a_lon"), cell_key(a_lat, a_lon).alias("a_region_id"),
        b_lat.alias("b_lat"), b_lon.alias("b_lon"), cell_key(b_lat, b_lon).alias("b_region_id"))


def monthly_signal(larvae: DataFrame, grid: str = "round", shift_months: int = 0) -> DataFrame:
    """Mean larvae count per cell and UTC month (NaN and NULL counts skipped).

    ``shift_months`` moves the month before grouping, so a later equi-join on
    the shifted month reuses this aggregate's partitioning.
    """
    month = month_start(F.col("time"))
    if shift_months:
        month = F.add_months(month, shift_months)
    grouped = (located_samples(larvae)
               .groupBy(grid_bin(F.col("latitude"), grid).alias("lat_bin"),
                        grid_bin(F.col("longitude"), grid).alias("lon_bin"), month.alias("month"))
               .agg(F.avg(nan_to_null(F.col("larvae_count"))).alias("larvae_density"),
                    F.count(F.lit(1)).alias("n_samples")))
    return _with_key(grouped).select(*SIGNAL_COLUMNS)


def monthly_outcome(catch: DataFrame, grid: str = "round", shift_months: int = 0) -> DataFrame:
    """Mean catch count per species row for each cell and UTC month."""
    month = month_start(F.col("datetime_UTC"))
    if shift_months:
        month = F.add_months(month, shift_months)
    rows = located_catch(catch.where(F.col("datetime_UTC").isNotNull()))
    grouped = (rows.groupBy(grid_bin(F.col("Latitude"), grid).alias("lat_bin"),
                            grid_bin(F.col("Longitude"), grid).alias("lon_bin"), month.alias("month"))
               .agg(F.avg(parse_decimal(F.col("totalNumber"))).alias("catch_avg"),
                    F.count(F.lit(1)).alias("n_records")))
    return _with_key(grouped).select("region_id", "lat_bin", "lon_bin", "month", "catch_avg", "n_records")


def lagged_join(larvae: DataFrame, catch: DataFrame, lag_months: int = 2, grid: str = "round") -> DataFrame:
    """Each cell's monthly larvae density paired with its mean catch ``lag_months`` later.

    The catch series is grouped on its month moved back by the lag, so both
    sides are hash-partitioned on the same keys and the join adds no shuffle.
    """
    signal = monthly_signal(larvae, grid).where(F.col("larvae_density").isNotNull())
    outcome = (monthly_outcome(catch, grid, shift_months=-lag_months)
               .where(F.col("catch_avg").isNotNull())
               .select("lat_bin", "lon_bin", "month", "catch_avg"))
    return (signal.join(outcome, ["lat_bin", "lon_bin", "month"], "inner")
            .select("region_id", "month", "larvae_density", "catch_avg"))


def latest_per_cell(pairs: DataFrame) -> DataFrame:
    """The pair with the greatest month in each cell."""
    latest = F.max_by(F.struct("month", "larvae_density", "catch_avg"), F.col("month"))
    return (pairs.groupBy("region_id").agg(latest.alias("p"))
            .select("region_id", "p.month", "p.larvae_density", "p.catch_avg"))


def _cell_signal(larvae: DataFrame, grid: str) -> DataFrame:
    return (located_samples(larvae)
            .groupBy(grid_bin(F.col("latitude"), grid).alias("lat_bin"),
                     grid_bin(F.col("longitude"), grid).alias("lon_bin"))
            .agg(F.avg(nan_to_null(F.col("larvae_count"))).alias("larvae_density")))


def _cell_outcome(catch: DataFrame, grid: str) -> DataFrame:
    return (located_catch(catch)
            .groupBy(grid_bin(F.col("Latitude"), grid).alias("lat_bin"),
                     grid_bin(F.col("Longitude"), grid).alias("lon_bin"))
            .agg(F.avg(parse_decimal(F.col("totalNumber"))).alias("catch_avg")))


def cell_means(larvae: DataFrame, catch: DataFrame, grid: str = "floor") -> DataFrame:
    """All-time mean larvae count and mean catch per cell, from raw rows.

    One row per cell present in either table; a side without values is NULL.
    """
    joined = _cell_signal(larvae, grid).join(_cell_outcome(catch, grid), ["lat_bin", "lon_bin"], "full")
    return _with_key(joined).select("region_id", "lat_bin", "lon_bin", "larvae_density", "catch_avg")


def cell_join(larvae: DataFrame, catch: DataFrame, grid: str = "floor") -> DataFrame:
    """Cells with both an all-time larvae density and a mean catch."""
    s = _cell_signal(larvae, grid).where(F.col("larvae_density").isNotNull())
    o = _cell_outcome(catch, grid).where(F.col("catch_avg").isNotNull())
    return _with_key(s.join(o, ["lat_bin", "lon_bin"], "inner")).select("region_id", "larvae_density", "catch_avg")


def cell_overlap(larvae: DataFrame, catch: DataFrame) -> DataFrame:
    """Cells seen in both tables: grid ``a`` (rounded 0.25°) and grid ``b`` (floored 0.5°)."""
    frames = []
    for name, grid in (("a", "round"), ("b", "floor")):
        s = (larvae.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .select(grid_bin(F.col("latitude"), grid).alias("lat_bin"),
                     grid_bin(F.col("longitude"), grid).alias("lon_bin")))
        c = (catch.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
             .select(grid_bin(F.col("Latitude"), grid).alias("lat_bin"),
                     grid_bin(F.col("Longitude"), grid).alias("lon_bin")))
        both = s.intersect(c)
        frames.append(both.select(F.lit(name).alias("grid"), cell_key(F.col("lat_bin"), F.col("lon_bin")).alias("region_id")))
    return frames[0].unionByName(frames[1])


def _first_months(months: DataFrame, dataset: str, k: int) -> DataFrame:
    top = months.where(F.col("month").isNotNull()).distinct().orderBy("month").limit(k)
    return top.select(F.lit(dataset).alias("dataset"),
                      F.row_number().over(Window.orderBy("month")).alias("pos"), "month")


def month_coverage(larvae: DataFrame, catch: DataFrame, lag_months: int = 2, k: int = 20) -> DataFrame:
    """The earliest ``k`` months of the larvae series and of the lag-shifted catch series.

    ``orderBy().limit()`` is a distributed top-k: each task keeps its ``k``
    smallest months and only those meet in the final task.
    """
    s = monthly_signal(larvae).select("month")
    o = monthly_outcome(catch, shift_months=-lag_months).select("month")
    return _first_months(s, "larvae", k).unionByName(_first_months(o, "catch", k))


def _stage(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("region_id").alias("cells"))


def coverage_counts(larvae: DataFrame, catch: DataFrame, lag_months: int = 2) -> DataFrame:
    """Row and distinct-cell counts at each stage of both forecasting passes.

    The monthly series and the cell means are stored, and the pairs of either pass
    are counted from them, not from the raw tables again.
    """
    signal, outcome, means = map(checkpointed, (monthly_signal(larvae), monthly_outcome(catch), cell_means(larvae, catch)))
    with_signal, with_outcome = F.col("larvae_density").isNotNull(), F.col("catch_avg").isNotNull()
    shifted = outcome.where(with_outcome).select("lat_bin", "lon_bin", F.add_months("month", -lag_months).alias("month"))
    stages = [
        _stage(signal, "signal_monthly"),
        _stage(outcome, "outcome_monthly"),
        _stage(signal.where(with_signal).join(shifted, ["lat_bin", "lon_bin", "month"]), "lagged_pairs"),
        _stage(cell_overlap(larvae, catch).where(F.col("grid") == "a"), "overlap_a"),
        _stage(means.where(with_signal), "signal_cells_b"),
        _stage(means.where(with_outcome), "outcome_cells_b"),
        _stage(means.where(with_signal & with_outcome), "cell_pairs_b"),
    ]
    return reduce(DataFrame.unionByName, stages)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values (NULL, or NaN in a double column) per table and column."""
    frames = []
    for name, df in tables.items():
        counts = []
        for f in df.schema.fields:
            c = F.col(f.name)
            missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, DoubleType) else c.isNull()
            counts.append(F.count_if(missing).alias(f.name))
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
        long = wide.unpivot(["__rows"], df.columns, "column_name", "missing")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "missing",
                                  F.col("__rows").alias("rows")))
    return reduce(DataFrame.unionByName, frames)


def species_counts(catch: DataFrame, grid: str = "floor") -> DataFrame:
    """Number of catch records (not fish) per cell and exact scientific name."""
    grouped = (located_catch(catch)
               .groupBy(grid_bin(F.col("Latitude"), grid).alias("lat_bin"),
                        grid_bin(F.col("Longitude"), grid).alias("lon_bin"),
                        F.col("scientificName").alias("species"))
               .agg(F.count(F.lit(1)).alias("records")))
    return _with_key(grouped).select("region_id", "species", "records")


def top_species(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most recorded species per cell, ties by name in code-point order."""
    w = Window.partitionBy("region_id").orderBy(F.desc("records"), F.asc("species"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region_id", "rank", "species", "records"))


def species_lists(top: DataFrame) -> DataFrame:
    """Each cell's top species as one list in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "species")))
    return top.groupBy("region_id").agg(F.transform(ranked, lambda s: s["species"]).alias("species"))


def peak_months(signal: DataFrame, k: int = 2, lag_months: int = 2) -> DataFrame:
    """The ``k`` densest year-months per cell and the fishing month ``lag_months`` later."""
    w = Window.partitionBy("region_id").orderBy(F.desc_nulls_last("larvae_density"), F.asc("month"))
    return (signal.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region_id", "rank", "month", "larvae_density",
                    month_name(F.add_months(F.col("month"), lag_months)).alias("best_month")))


def seasonal_score(larvae: DataFrame, grid: str = "floor", lag_months: int = 2) -> DataFrame:
    """Monthly density over the cell's greatest monthly density, with the fishing month.

    NULL when the density is NULL or the cell's maximum is 0 or NULL.
    """
    signal = monthly_signal(larvae, grid)
    peak = F.max("larvae_density").over(Window.partitionBy("region_id"))
    return signal.select("region_id", "month", "larvae_density",
                         F.try_divide(F.col("larvae_density"), peak).alias("seasonal_score"),
                         month_name(F.add_months(F.col("month"), lag_months)).alias("fish_month_str"))
