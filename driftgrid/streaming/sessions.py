"""Bursts of changes to saved lists per user, kept current from a stream of list events.

A burst, or session, ends where a user makes no change for half an hour. Events
may arrive in any order and repeatedly. Each batch adds its events to the stored
history and works out anew the sessions of the users it touches, so a late event
lands where it belongs and may join two sessions into one.

Two events in one half hour of the clock always share a session. So events are
first summed by user and half hour, which spreads a very active user over all
tasks, and only these sums are put in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GAP_MILLIS = 30 * 60 * 1000
OPS = {"adds": "add", "removes": "remove", "clears": "clear"}
EVENTS = "event_id long, user_id long, op string, added_at long"
SESSIONS = "user_id long, session_start timestamp, session_end timestamp, events long, adds long, removes long, clears long"


def sessions(events: DataFrame) -> DataFrame:
    """One row per session from events with ``event_id``, ``user_id``, ``op`` and ``added_at`` in milliseconds."""
    counts = [F.count("*").alias("events"), *(F.count_if(F.col("op") == op).alias(c) for c, op in OPS.items())]
    slot = F.floor(F.col("added_at") / F.lit(GAP_MILLIS)).alias("slot")
    slots = events.dropDuplicates(["event_id"]).groupBy("user_id", slot).agg(F.min("added_at").alias("first"), F.max("added_at").alias("last"), *counts)
    order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= GAP_MILLIS, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(order))
    sums = [F.sum(c).alias(c) for c in ("events", *OPS)]
    grouped = numbered.groupBy("user_id", "session").agg(
        F.timestamp_millis(F.min("first")).alias("session_start"), F.timestamp_millis(F.max("last")).alias("session_end"), *sums)
    return grouped.drop("session")


def update_sessions(table_dir: str, history_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a batch of events and the sessions of its users."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch_id={batch_id:012d}"
        batch.select("event_id", "user_id", "op", "added_at").write.mode("overwrite").parquet(f"{history_dir}/{part}")
        touched = spark.read.schema(EVENTS).parquet(f"{history_dir}/{part}").select("user_id").distinct()
        history = spark.read.schema(f"{EVENTS}, batch_id long").parquet(history_dir).drop("batch_id")
        sessions(history.join(touched, "user_id", "left_semi")).write.mode("overwrite").parquet(f"{table_dir}/{part}")

    return update


def current_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every user's sessions from the newest batch that touched them."""
    rows = spark.read.schema(f"{SESSIONS}, batch_id long").parquet(table_dir)
    newest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["user_id", "batch_id"]).drop("batch_id")


def stream_sessions(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, schema: StructType, files_per_trigger: int = 1) -> None:
    """Run the session stream over event files in ``source_dir`` until drained.

    Progress and history are kept under ``checkpoint``: a run that was stopped
    goes on where it was, and a batch that runs again replaces what it had written.
    """
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    query = (events.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
             .foreachBatch(update_sessions(table_dir, f"{checkpoint}/history")).trigger(availableNow=True).start())
    query.awaitTermination()
