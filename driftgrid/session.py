"""Session settings and the shared folder that jobs write to.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), unless the caller
passes an explicit output folder. Reliable checkpoints go to the same place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "driftgrid", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for k, v in {**RECOMMENDED_CONF, **quiet, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job writes to: ``out_dir`` if given, else ``<shared>/driftgrid/<job>``."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/driftgrid/{job}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


#: Folders that ``checkpointed`` wrote and ``remove_copies`` has not removed yet.
_copies: list[str] = []


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a frame as Parquet in the shared folder and read it back.

    This cuts the lineage in one pass over the data, and the copy survives the
    loss of any executor. ``remove_copies`` removes it when it is no longer needed.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/driftgrid/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _copies.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_copies(spark: SparkSession) -> int:
    """Remove the intermediate copies that this process has written; returns their number.

    Jobs return frames that may still read such copies, so call this once their
    results are written or collected.
    """
    jvm, conf, removed = spark._jvm, spark._jsc.hadoopConfiguration(), 0
    while _copies:
        path = jvm.org.apache.hadoop.fs.Path(_copies.pop())
        removed += path.getFileSystem(conf).delete(path, True)
    return removed
