"""Results written to the shared work folder, to cut a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared work folder and read it back.

    The written rows outlive a lost executor, and later joins start from plain
    scans, whose skewed partitions Spark can split.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
