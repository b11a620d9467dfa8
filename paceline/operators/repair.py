"""Removing repeated rows and ids from the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.schema import ACTIVITY_COLUMNS


def repaired(activities: DataFrame, staged: DataFrame) -> DataFrame:
    """The activity columns plus `unresolved`, with one row per id where that can be decided.

    Equal rows become one. An id with several different rows takes the values
    of the newest staged run that holds it, if that run agrees with itself;
    otherwise its rows stay and are marked unresolved. Repairing the result
    again changes nothing.
    """
    rows = activities.select(*ACTIVITY_COLUMNS).distinct()
    disputed = rows.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").select("id")

    version = F.struct(*ACTIVITY_COLUMNS)
    per_run = staged.join(disputed, "id", "left_semi").groupBy("id", "run_id").agg(F.min(version).alias("low"), F.max(version).alias("high"))
    newest = per_run.groupBy("id").agg(F.max_by(F.struct("low", "high"), "run_id").alias("v"))
    agreed = newest.where("v.low <=> v.high").select("id", "v.low")

    status = disputed.join(agreed.select("id", F.lit(True).alias("_agreed")), "id", "left").select("id", F.coalesce("_agreed", F.lit(False)).alias("_agreed"))
    named = rows.where(F.col("id").isNotNull()).join(status, "id", "left").where("_agreed is null or not _agreed")
    kept = named.select(*ACTIVITY_COLUMNS, F.col("_agreed").isNotNull().alias("unresolved"))
    settled = agreed.select("low.*", F.lit(False).alias("unresolved"))
    nameless = rows.where(F.col("id").isNull()).withColumn("unresolved", F.lit(False))
    return kept.unionByName(settled).unionByName(nameless)
