"""Writing small hand-made tables to a scratch data folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from paceline.schema import ACTIVITY_SCHEMA, ATHLETE_SCHEMA


def instant(text: str) -> dt.datetime:
    """An ISO 8601 UTC instant as an aware datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def activity(id_, start, distance, activity_type="Run", athlete_id=1):
    d = None if distance is None else Decimal(str(distance))
    m = Decimal(600)
    return (id_, None if start is None else instant(start), d, m, m, Decimal(0), activity_type, athlete_id)


def write_activities(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/activities.parquet")


def write_athletes(spark: SparkSession, folder: str, rows: list[tuple]) -> None:
    full = [(a, f"user{a}", z, g, instant("2020-01-01T00:00:00Z")) for a, z, g in rows]
    spark.createDataFrame(full, ATHLETE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/athletes.parquet")
