"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from driftgrid.session import checkpointed
from driftgrid.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet input table by name, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path``; a missing path gives no rows.

    A damaged file fails the job that reads it: a smaller table would go unnoticed.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if is_missing(e):
            return spark.createDataFrame([], schema)
        raise


def read_parquet_whole(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, str]:
    """A copy of the Parquet at ``path``, and ``ok``, ``missing`` or ``damaged``.

    The rows are read once and kept, so what is returned has been read in full.
    Where any file cannot be read, there are no rows; other failures are raised.
    """
    nothing = spark.createDataFrame([], schema)
    try:
        return checkpointed(spark.read.schema(schema).parquet(path)), "ok"
    except AnalysisException as e:
        if is_missing(e):
            return nothing, "missing"
        raise
    except Py4JJavaError as e:
        if "[FAILED_READ_FILE" in str(e.java_exception):
            return nothing, "damaged"
        raise


def read_catch_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catch sheets as CSV, one file or a folder of them, each with a header line.

    ``NA`` means missing in numbers, times and positions; text columns keep it.
    Quoted text may hold commas, quotes and line breaks. A sheet with other
    columns, a line of another length and a value that cannot be read fail the
    job, so that no line goes missing unnoticed.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schemas.CATCH_RECORDS.fields])
    raw = (spark.read.schema(as_text).option("header", "true").option("enforceSchema", "false")
           .option("multiLine", "true").option("escape", '"').option("nullValue", "\u0000")
           .option("recursiveFileLookup", "true").option("mode", "FAILFAST").csv(path))
    typed = [F.col(f.name) if f.dataType == StringType()
             else F.when(F.trim(f.name) != "NA", F.col(f.name)).cast(f.dataType).alias(f.name)
             for f in schemas.CATCH_RECORDS.fields]
    return raw.select(*typed)


_FORECAST_JSON = StructType([
    StructField(f.name, StringType() if f.name == "species" else f.dataType, True)
    for f in schemas.FORECAST_RECORDS.fields
])


def read_forecast_json(spark: SparkSession, path: str) -> DataFrame:
    """Forecast records stored as a JSON array or as JSON Lines, in one file or a folder.

    ``species`` may be stored as a list or as a single name; both become a
    list. A missing path gives no rows; a damaged record fails the job that
    reads it, so that the records are read whole or not at all.
    """
    found = _forecast_json(spark, path, _FORECAST_JSON, {"mode": "FAILFAST"})
    return found if found is not None else spark.createDataFrame([], schemas.FORECAST_RECORDS)


def read_forecast_json_checked(spark: SparkSession, path: str) -> DataFrame | None:
    """The same with a column ``damaged``, the text of each record that could not be read; None if nothing is there."""
    schema = StructType([*_FORECAST_JSON.fields, StructField("damaged", StringType())])
    return _forecast_json(spark, path, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damaged"})


def _forecast_json(spark: SparkSession, path: str, schema: StructType, options: dict[str, str]) -> DataFrame | None:
    try:
        first = spark.read.text(path).where(F.trim("value") != "").select(F.ltrim("value").alias("value")).first()
    except AnalysisException as e:
        if is_missing(e):
            return None
        raise
    is_array = first is not None and first["value"].startswith("[")
    raw = spark.read.schema(schema).options(multiLine=str(is_array).lower(), **options).json(path)
    sp = F.col("species")
    as_list = (F.when(sp.isNull(), F.lit(None).cast(ArrayType(StringType())))
               .when(F.ltrim(sp).startswith("["), F.from_json(sp, ArrayType(StringType())))
               .otherwise(F.array(sp)))
    return raw.withColumn("species", as_list).select(*schema.fieldNames())
