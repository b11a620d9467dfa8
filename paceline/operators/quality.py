"""Data-quality checks of the activity table.

Each check counts rows that change report results. The table is scanned once
for the per-row checks; the two repeat checks each need one aggregation, by
id and by the whole row, and both aggregate partially before shuffling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.calendar import utc_instant
from paceline.functions.zones import is_valid_zone
from paceline.schema import ACTIVITY_COLUMNS
from paceline.settings import RUN_TYPE


def _as_rows(agg: DataFrame, names: list[str]) -> DataFrame:
    """One (check, row_count) row per named column of a one-row aggregate."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("row_count")) for n in names])
    return agg.select(F.inline(pairs))


def validate(activities: DataFrame, as_of: date, history_start: date = date(2020, 1, 1), run_type: str = RUN_TYPE) -> DataFrame:
    """check, row_count for the ten checks, in a fixed order."""
    t = F.col("activity_type")

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0))

    per_row = activities.agg(
        count_if(F.col("id").isNull()).alias("null_id"),
        count_if(F.col("start_date").isNull()).alias("null_start_date"),
        count_if(F.col("distance").isNull()).alias("null_distance"),
        count_if(F.col("distance") < 0).alias("negative_distance"),
        count_if(t.isNull()).alias("null_activity_type"),
        count_if((t != F.lit(run_type)) & (F.lower(F.btrim(t, F.lit(" \t\n\r\x0b\x0c"))) == F.lit(run_type.lower()))).alias("near_run_type"),
        count_if(F.col("start_date") >= utc_instant(as_of)).alias("future_start"),
        count_if(F.col("start_date") < utc_instant(history_start)).alias("before_2020"),
    )
    by_id = (
        activities.where(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .agg(F.coalesce(F.sum(F.when(F.col("count") >= 2, F.col("count"))), F.lit(0)).alias("repeated_id_rows"))
    )
    by_row = (
        activities.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("exact_repeat_rows"))
    )
    order = ["null_id", "repeated_id_rows", "exact_repeat_rows", "null_start_date", "null_distance",
             "negative_distance", "null_activity_type", "near_run_type", "future_start", "before_2020"]
    out = (
        _as_rows(per_row, ["null_id", "null_start_date", "null_distance", "negative_distance",
                           "null_activity_type", "near_run_type", "future_start", "before_2020"])
        .unionByName(_as_rows(by_id, ["repeated_id_rows"]))
        .unionByName(_as_rows(by_row, ["exact_repeat_rows"]))
    )
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check"))
    return out.orderBy(rank).select("check", "row_count")


def duplicate_ids(activities: DataFrame) -> DataFrame:
    """id, row_count, distinct_rows, athletes for every non-null id stored more than once.

    Whole rows are grouped first (nulls compare equal), then the groups by id.
    """
    versions = activities.where(F.col("id").isNotNull()).groupBy(*ACTIVITY_COLUMNS).count()
    return (
        versions.groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("athlete_id").alias("athletes"),
        )
        .where(F.col("row_count") >= 2)
        .select("id", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"), F.col("athletes").cast("bigint"))
    )


def unusable_zones(athletes: DataFrame) -> DataFrame:
    """athlete_id, time_zone, issue ('null' or 'invalid') for zones that fall back."""
    z = F.col("time_zone")
    return athletes.where(~is_valid_zone(z)).select(
        "athlete_id", "time_zone", F.when(z.isNull(), F.lit("null")).otherwise(F.lit("invalid")).alias("issue")
    )
