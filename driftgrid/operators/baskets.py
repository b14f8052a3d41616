"""Species caught together: frequent sets of species per haul, and what they say about each other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.functions.text import trim_ws
from driftgrid.session import checkpointed

#: A frequent set is held by one haul in so many at least, and by so many hauls.
ONE_IN, LEAST_HAULS = 100, 3


def baskets(counts: DataFrame) -> DataFrame:
    """``species``, the distinct species in each haul, from catch rows with their ``lenient`` count.

    A species whose count is zero was not caught; one without a count was.
    """
    caught = counts.where(F.coalesce(F.col("lenient") != 0, F.lit(True)))
    return caught.groupBy("ship", "set").agg(F.collect_set(F.lower(trim_ws(F.col("scientificName")))).alias("species"))


def caught_together(hauls: DataFrame, one_in: int = ONE_IN, least_hauls: int = LEAST_HAULS) -> DataFrame:
    """For every frequent set and species in it: how often that species comes with the ``given`` others.

    FP-growth finds the sets; every part of a frequent set is frequent itself, so
    the shares of the parts are joined from the same table.
    """
    hauls = checkpointed(hauls)
    n = hauls.count()
    need = max(least_hauls, -(-n // one_in))
    # The support lies half a haul below the limit, so that no rounding moves it.
    model = FPGrowth(itemsCol="species", minSupport=min(1.0, (need - 0.5) / max(n, 1)), minConfidence=1.0).fit(hauls)
    sets = checkpointed(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("hauls")).where(F.col("hauls") >= need))
    rules = sets.where(F.size("items") > 1).select("items", "hauls", F.explode("items").alias("species"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("species")))
    given = sets.select(F.col("items").alias("given"), F.col("hauls").alias("with_given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("species"), F.col("hauls").alias("with_species"))
    confidence = F.col("hauls") / F.col("with_given")
    return rules.join(given, "given").join(alone, "species").select(
        "given", "species", "hauls", (F.col("hauls") / n).alias("support"), confidence.alias("confidence"), (confidence / (F.col("with_species") / n)).alias("lift"))
