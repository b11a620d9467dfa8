"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.schema import TABLE_SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` of `data_dir` as a stream of its Parquet files.

    The table may be one file or a folder of files; new files landing in a
    folder arrive as new micro-batches. The file stream source needs a glob
    when the table is a single file, so the name is matched as a pattern.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files with the schema of table `name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
