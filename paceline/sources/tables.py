"""Reading the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paceline.schema import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` of `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_activities(spark: SparkSession, path: str) -> DataFrame:
    """Read an activity table (or a staged batch) with the fixed schema.

    A path that does not exist reads as an empty table with the same schema.
    """
    try:
        return spark.read.schema(ACTIVITY_SCHEMA).parquet(path).select(*ACTIVITY_COLUMNS)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return spark.createDataFrame([], ACTIVITY_SCHEMA)


def ensure_activity_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the typed, empty activity table at `path` when it is absent, then read it."""
    try:
        spark.read.schema(ACTIVITY_SCHEMA).parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        spark.createDataFrame([], ACTIVITY_SCHEMA).write.mode("errorifexists").parquet(path)
    return read_activities(spark, path)
