"""How well credentials are found, measured on texts in which their places are known.

Defined results: null texts and null or empty lists of secrets count as having none. Rows are
judged one by one, so repeated rows are judged alike, and further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgrid.llm import credentials

KNOWN = "array<struct<kind:string,start:int,end:int>>"


def judge_spans(docs: DataFrame, tagger: credentials.SecretTagger | None = None) -> DataFrame:
    """One row per known secret, and one per mark of the tagger that touches none.

    ``docs`` has ``doc_id``, ``text`` and ``secrets``, the known places (``kind``, ``start``,
    ``end``; code points, end exclusive). ``covered`` is the largest share of the secret under one finding,
    ``exact`` says whether a finding has its very ends. Needless marks have the kind ``none``.
    Findings of fixed patterns are not counted as needless: they are what the patterns ask for.
    """
    known = F.coalesce(F.col("secrets").cast(KNOWN), F.array().cast(KNOWN))
    found = docs.select("doc_id", known.alias("known"), credentials.find(F.col("text"), tagger).alias("found"))
    shared = lambda s, f: F.greatest(F.lit(0), F.least(s["end"], f["end"]) - F.greatest(s["start"], f["secret_start"]))
    judged = F.transform("known", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.coalesce(F.array_max(F.transform("found", lambda f: shared(s, f))) / (s["end"] - s["start"]), F.lit(0.0)).alias("covered"),
        F.exists("found", lambda f: (f["secret_start"] == s["start"]) & (f["end"] == s["end"])).alias("exact")))
    needless = F.filter("found", lambda f: (f["kind"] == "crf") & ~F.exists("known", lambda s: shared(s, f) > 0))
    marks = F.transform(needless, lambda f: F.struct(
        F.lit("none").alias("kind"), f["secret_start"].alias("start"), f["end"].alias("end"), F.lit(0.0).alias("covered"), F.lit(False).alias("exact")))
    return found.select("doc_id", F.inline(F.concat(judged, marks)))


def accuracy(judged: DataFrame) -> DataFrame:
    """Per kind: number of secrets, how many were touched and how many found with their very ends, and the mean share covered."""
    return judged.groupBy("kind").agg(F.count("*").alias("spans"), F.count_if(F.col("covered") > 0).alias("touched"),
                                      F.count_if("exact").alias("exact"), F.avg("covered").alias("covered"))
