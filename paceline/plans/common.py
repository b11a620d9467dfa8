"""Shared inputs of the plans: the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators.filters import of_type
from paceline.settings import RUN_TYPE
from paceline.sources.tables import read_table


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athletes")


def runs(spark: SparkSession, data_dir: str, activity_type: str = RUN_TYPE) -> DataFrame:
    """Activities of the reported type (exact match)."""
    return of_type(activities(spark, data_dir), activity_type)
