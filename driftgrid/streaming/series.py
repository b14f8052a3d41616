"""A monthly larvae-density series kept current by merging batches of tows.

The store keeps, per cell and month, the sum and count of larvae counts and
the number of samples, so a merge only adds partial sums: the series always
equals a full recomputation. A *ledger* of sample ids already counted makes a
merge idempotent: a tow delivered twice, or a batch merged twice, counts once.

Both the series and the ledger are kept per month. Copies of a tow are
identical rows, so they fall in the same month, and a merge reads and
rewrites only the months its batch touches: late tows cost the months they
land in, not the whole history.

Commits are atomic without renames: a merge writes its months into a fresh
folder, then appends one manifest row mapping every month to the folder that
holds its current version. Readers take the newest manifest row, so a merge
stopped half-way leaves the previous series in force.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from driftgrid.functions.dates import month_start
from driftgrid.functions.grid import cell_key, grid_bin
from driftgrid.functions.text import nan_to_null
from driftgrid.session import checkpointed, new_run_id

STATE_SCHEMA = StructType([
    StructField("lat_bin", DoubleType()), StructField("lon_bin", DoubleType()), StructField("month", DateType()),
    StructField("count_sum", DoubleType()), StructField("count_n", LongType()), StructField("n_samples", LongType()),
])
LEDGER_SCHEMA = StructType([StructField("sample_id", LongType()), StructField("month", DateType())])
MANIFEST_SCHEMA = StructType([
    StructField("version", IntegerType()), StructField("months", StringType()),
    StructField("committed_at", TimestampType()),
])
SERIES_COLUMNS = ["region_id", "lat_bin", "lon_bin", "month", "larvae_density", "n_samples"]


class MonthlySeriesStore:
    """Monthly density per rounded quarter-degree cell, stored under ``root``.

    A manifest row's ``months`` maps each month to the folders holding its
    series rows and its ledger slices.
    """

    def __init__(self, spark: SparkSession, root: str, grid: str = "round"):
        self.spark, self.root, self.grid = spark, root.rstrip("/"), grid

    def _head(self) -> tuple[int, dict]:
        """Newest version and its folders; only a manifest that is not there counts as an empty store."""
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        row = m.orderBy(F.desc("version")).first()
        if row is None:
            return 0, {}
        return row["version"], json.loads(row["months"])

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def state(self, months: list[str] | None = None) -> DataFrame:
        _, index = self._head()
        keys = index if months is None else [m for m in months if m in index]
        return self._read([index[m]["series"] for m in keys], STATE_SCHEMA)

    def ledger(self, months: list[str]) -> DataFrame:
        _, index = self._head()
        return self._read([p for m in months if m in index for p in index[m]["ledger"]], LEDGER_SCHEMA)

    def series(self) -> DataFrame:
        """The current series: ``region_id, lat_bin, lon_bin, month, larvae_density, n_samples``."""
        s = self.state()
        return s.select(cell_key(F.col("lat_bin"), F.col("lon_bin")).alias("region_id"), "lat_bin", "lon_bin",
                        "month", F.try_divide(F.col("count_sum"), F.col("count_n")).alias("larvae_density"),
                        "n_samples")

    def merge(self, tows: DataFrame) -> int:
        """Merge raw tows into the series; returns the new version number."""
        version, index = self._head()
        located = (tows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                   .withColumn("month", month_start(F.col("time"))))
        touched = sorted(str(r[0]) for r in located.select("month").distinct().collect())
        if not touched:
            return version
        # Kept, since the months, the ledger and the sums below all read it.
        fresh = checkpointed(located.dropDuplicates(["sample_id"])
                             .join(self.ledger(touched), ["sample_id", "month"], "left_anti")
                             .select("sample_id", "month", "latitude", "longitude", "larvae_count"))
        run = f"{self.root}/v{version + 1:06d}-{new_run_id()}"
        fresh_months = {str(r[0]) for r in fresh.select("month").distinct().collect()}
        # Each month goes to its own folder and keeps ``month`` in the files, so
        # a month's folder can be read on its own.
        (fresh.select("sample_id", "month").withColumn("month_key", F.col("month"))
         .write.mode("errorifexists").partitionBy("month_key").parquet(f"{run}/ledger"))
        count = nan_to_null(F.col("larvae_count"))
        partial = (fresh.groupBy(grid_bin(F.col("latitude"), self.grid).alias("lat_bin"),
                                 grid_bin(F.col("longitude"), self.grid).alias("lon_bin"), "month")
                   .agg(F.sum(count).alias("count_sum"), F.count(count).alias("count_n"),
                        F.count(F.lit(1)).alias("n_samples")))
        merged = (self.state(touched).unionByName(partial)
                  .groupBy("lat_bin", "lon_bin", "month")
                  .agg(F.sum("count_sum").alias("count_sum"), F.sum("count_n").alias("count_n"),
                       F.sum("n_samples").alias("n_samples")))
        (merged.withColumn("month_key", F.col("month"))
         .write.mode("errorifexists").partitionBy("month_key").parquet(f"{run}/series"))
        new_index = dict(index)
        for m in touched:
            if m not in index and m not in fresh_months:
                continue
            ledger = index.get(m, {"ledger": []})["ledger"]
            if m in fresh_months:
                ledger = ledger + [f"{run}/ledger/month_key={m}"]
            new_index[m] = {"series": f"{run}/series/month_key={m}", "ledger": ledger}
        row = (version + 1, json.dumps(new_index, sort_keys=True), dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/manifest")
        return version + 1


def stream_into_series(spark: SparkSession, source_dir: str, store: MonthlySeriesStore, checkpoint: str,
                       schema: StructType, files_per_trigger: int = 1) -> None:
    """Feed tow files arriving in ``source_dir`` into ``store`` until the folder is drained.

    Progress lives in ``checkpoint``; each micro-batch is one idempotent merge,
    so a restart neither loses nor double counts tows, and late tows simply
    update their own month.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, _: store.merge(df)).trigger(availableNow=True).start())
    query.awaitTermination()
