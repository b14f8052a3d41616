"""Incremental jobs: the mergeable monthly series and the event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgrid.session import new_run_id, output_dir
from driftgrid.sources import schemas
from driftgrid.sources.tables import read_table
from driftgrid.streaming import saved_lists, series, sessions


def monthly_series_upsert(spark: SparkSession, data_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Build the stored series from tows ingested up to ``cutoff``, then merge the rest.

    ``cutoff`` defaults to the approximate median ingestion time. The result
    equals the monthly series recomputed over the whole table.
    """
    larvae = read_table(spark, data_dir, "larvae_samples")
    if cutoff is None:
        cutoff = larvae.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
        cutoff = F.timestamp_micros(F.lit(cutoff))
    else:
        cutoff = F.lit(cutoff).cast("timestamp")
    root = f"{output_dir(spark, 'monthly_series_upsert', out_dir)}/{new_run_id()}"
    store = series.MonthlySeriesStore(spark, root)
    store.merge(larvae.where(F.col("ingested_at") <= cutoff))
    store.merge(larvae.where(F.col("ingested_at") > cutoff))
    return store.series()


def monthly_signal_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Run the tow stream over the files in ``source_dir``, so many at a time, and return the series."""
    root = f"{output_dir(spark, 'monthly_signal_stream', out_dir)}/{new_run_id()}"
    store = series.MonthlySeriesStore(spark, f"{root}/series")
    series.stream_into_series(spark, source_dir, store, f"{root}/checkpoint", schemas.LARVAE_SAMPLES, files_per_trigger)
    return store.series()


def saved_items_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the saved-list stream over the event files in ``source_dir`` and return the lists."""
    root = f"{output_dir(spark, 'saved_items_stream', out_dir)}/{new_run_id()}"
    saved_lists.stream_saved_lists(spark, source_dir, f"{root}/table", f"{root}/checkpoint",
                                   schemas.SAVED_ITEM_EVENTS)
    return saved_lists.current_lists(spark, f"{root}/table")


def saved_list_sessions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the session stream over the event files in ``source_dir``; bursts of changes per user.

    With the same ``out_dir`` a later run takes up the new files only.
    """
    root = out_dir or f"{output_dir(spark, 'saved_list_sessions')}/{new_run_id()}"
    sessions.stream_sessions(spark, source_dir, f"{root}/table", f"{root}/checkpoint", schemas.SAVED_ITEM_EVENTS)
    return sessions.current_sessions(spark, f"{root}/table")
