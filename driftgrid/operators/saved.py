"""Saved trip lists replayed from add, remove and clear events.

Rules, per user, in ``(added_at, event_id)`` order: an add drops any item with
the same ``(zone_id, species)``, puts the new item first and keeps the first
50; a remove drops the matching item; a clear empties the list. An item cut
off by the limit is gone until it is added again.

Only a short tail of each user's history decides the final list, and it is
found with distributed aggregates before any per-user replay:

* events before the user's last clear are irrelevant;
* a key is in the final list only if its last event is an add (a *candidate*);
  candidates end up in the list newest first, and survivors of the limit
  form a prefix of that order, because the limit always evicts the oldest;
* so only events from the 50th-newest candidate's add onwards matter:
  replaying just those from an empty list gives exactly the final list.

Users whose tail can reach the limit are resolved with window aggregates that
find which candidates the limit evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from driftgrid.session import checkpointed

LIMIT = 50
ITEM_FIELDS = ["zone_id", "species", "zone_name", "lat", "lon", "yield", "confidence", "window_start",
               "window_end", "added_at", "event_id"]

SAVED_ITEMS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("position", IntegerType()),
    StructField("zone_id", StringType()), StructField("species", StringType()),
    StructField("zone_name", StringType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("yield", DoubleType()), StructField("confidence", DoubleType()),
    StructField("window_start", StringType()), StructField("window_end", StringType()),
    StructField("added_at", LongType()), StructField("event_id", LongType()),
])
OUTPUT_COLUMNS = SAVED_ITEMS_SCHEMA.fieldNames()


def order_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.struct("added_at", "event_id"))


def _live_and_candidates(events: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Events after each user's last clear, and the newest ``limit`` candidates per user.

    A candidate is a key whose last event is an add; it carries that add's fields.
    """
    ev = order_key(events.dropDuplicates(["event_id"]))
    last_clear = (ev.where(F.col("op") == "clear").groupBy("user_id").agg(F.max("_k").alias("_clear")))
    live = (ev.where(F.col("op").isin("add", "remove"))
            .join(last_clear, "user_id", "left")
            .where(F.col("_clear").isNull() | (F.col("_k") > F.col("_clear"))).drop("_clear"))
    item = F.struct("op", "_k", *ITEM_FIELDS)
    last = live.groupBy("user_id", "zone_id", "species").agg(F.max_by(item, F.col("_k")).alias("_last"))
    w = Window.partitionBy("user_id").orderBy(F.desc("_k"))
    cands = (last.where(F.col("_last.op") == "add")
             .select("user_id", *[F.col(f"_last.{c}").alias(c) for c in ["_k", *ITEM_FIELDS]])
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit))
    return live, cands


def _survivors(tail: DataFrame, cands: DataFrame, limit: int) -> DataFrame:
    """Candidates of heavy users that the limit never evicted.

    An item stays while fewer than ``limit`` newer items are present. Each add
    opens a presence interval that the key's next event closes; newer items
    are never evicted before an older one, so this count is exact while the
    older item is listed. For every candidate, the running count of open
    intervals younger than its add is taken over the user's tail in event
    order (a spillable window); a candidate whose count ever reaches
    ``limit`` was evicted.
    """
    key = ["user_id", "zone_id", "species"]
    ev = tail.withColumn("_next", F.lead("_k").over(Window.partitionBy(*key).orderBy("_k")))
    adds = ev.where(F.col("op") == "add")
    opens = adds.select("user_id", F.col("_k").alias("_t"), F.lit(1).alias("_d"), F.col("_k").alias("_s"))
    closes = adds.where(F.col("_next").isNotNull()).select(
        "user_id", F.col("_next").alias("_t"), F.lit(-1).alias("_d"), F.col("_k").alias("_s"))
    thresholds = cands.groupBy("user_id").agg(F.array_sort(F.collect_list("_k")).alias("_thr"))
    steps = opens.unionByName(closes).join(thresholds, "user_id")
    running = Window.partitionBy("user_id").orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    counted = steps.select("user_id", *[
        F.sum(F.when(F.col("_s") > F.get(F.col("_thr"), j), F.col("_d")).otherwise(F.lit(0))).over(running)
        .alias(f"_c{j}") for j in range(limit)])
    peaks = counted.groupBy("user_id").agg(F.array(*[F.max(f"_c{j}") for j in range(limit)]).alias("_peak"))
    ranked = cands.join(thresholds, "user_id").join(peaks, "user_id", "left")
    j = F.array_position(F.col("_thr"), F.col("_k")) - 1
    kept = ranked.where(F.coalesce(F.get(F.col("_peak"), j.cast("int")), F.lit(0)) < limit)
    return kept.select("user_id", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("_k")))
                       .cast("int").alias("position"), *ITEM_FIELDS)


def saved_items(events: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Each user's final saved list, position 1 being the newest item.

    A user whose relevant tail holds at most ``limit`` adds can never reach
    the limit in it, so the list is exactly the candidates, newest first.
    For the other users the evicted candidates are found with window
    aggregates over the tail (see :func:`_survivors`); no Python runs.
    """
    live, cands = map(checkpointed, _live_and_candidates(events, limit))
    cutoff = cands.groupBy("user_id").agg(F.min("_k").alias("_from"))
    tail = live.join(cutoff, "user_id").where(F.col("_k") >= F.col("_from")).drop("_from")
    adds = tail.where(F.col("op") == "add").groupBy("user_id").agg(F.count(F.lit(1)).alias("_adds"))
    heavy = adds.where(F.col("_adds") > limit).select("user_id")
    light = (cands.join(heavy, "user_id", "left_anti")
             .select("user_id", F.col("_r").cast("int").alias("position"), *ITEM_FIELDS))
    survivors = _survivors(tail.join(heavy, "user_id", "left_semi"), cands.join(heavy, "user_id", "left_semi"), limit)
    return light.select(*OUTPUT_COLUMNS).unionByName(survivors.select(*OUTPUT_COLUMNS))
