"""Saved trip lists kept current from a stream of list events.

Events may arrive in any order, however late, and repeatedly. Each batch adds
its events to the stored history and works out anew the lists of the users it
touches, by the same rules as the batch job. A late event therefore lands where
it belongs, and an ``event_id`` that arrives again changes nothing.

A user's history before the last clear can never matter again, whatever arrives
later, but it is kept: the history is the record that lists are rebuilt from.

Lists and history are stored under the id of their batch, so a batch that is
run again after a stop replaces what it had written. The table's current content
is each user's list from its newest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from driftgrid.operators.saved import ITEM_FIELDS, OUTPUT_COLUMNS, SAVED_ITEMS_SCHEMA, saved_items

_ITEMS = [f for f in SAVED_ITEMS_SCHEMA.fields if f.name in ITEM_FIELDS]
HISTORY_SCHEMA = StructType([StructField("user_id", LongType()), StructField("op", StringType()), *_ITEMS])
BATCH_ID = StructField("batch_id", LongType())


def update_lists(table_dir: str, history_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a batch of events and the lists that it changes."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch_id={batch_id:012d}"
        batch.select(*HISTORY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{history_dir}/{part}")
        touched = spark.read.schema(HISTORY_SCHEMA).parquet(f"{history_dir}/{part}").select("user_id").distinct()
        history = spark.read.schema(StructType([*HISTORY_SCHEMA.fields, BATCH_ID])).parquet(history_dir)
        lists = saved_items(history.drop("batch_id").join(touched, "user_id", "left_semi"))
        # A row at position 0 marks the user's newest batch, also where the list became empty.
        marks = touched.withColumn("position", F.lit(0))
        lists.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{table_dir}/{part}")

    return update


def current_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's newest list from the saved-items table (empty lists omitted)."""
    rows = spark.read.schema(StructType([*SAVED_ITEMS_SCHEMA.fields, BATCH_ID])).parquet(table_dir)
    newest = rows.where("position = 0").groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.where("position >= 1").join(newest, ["user_id", "batch_id"]).select(*OUTPUT_COLUMNS)


def stream_saved_lists(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       schema: StructType, files_per_trigger: int = 1) -> None:
    """Run the saved-list stream over event files in ``source_dir`` until drained.

    Progress and the users' history are kept under ``checkpoint``.
    """
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    query = (events.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
             .foreachBatch(update_lists(table_dir, f"{checkpoint}/history"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
