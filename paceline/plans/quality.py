"""Data-quality audits of the activity and athlete tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.calendar import utc_date, year_of
from paceline.operators import outings, quality
from paceline.operators.rollups import km
from paceline.operators.trends import local_and_utc_years
from paceline.plans.common import activities, athletes, runs
from paceline.settings import AS_OF, DASHBOARD_ZONE


def validate_activity_table(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Counts of missing keys, repeats, nulls, odd type spellings and out-of-span dates."""
    return quality.validate(activities(spark, data_dir), as_of)


def duplicate_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored in more than one row, with row, version and athlete counts."""
    return quality.duplicate_ids(activities(spark, data_dir))


def athlete_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose time zone is null or not an IANA name and so falls back."""
    return quality.unusable_zones(athletes(spark, data_dir))


def distance_by_activity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete, UTC year and raw activity type: activity count and km."""
    rows = activities(spark, data_dir).where(F.col("start_date").isNotNull())
    return rows.groupBy("athlete_id", year_of(utc_date("start_date")).alias("year"), "activity_type").agg(
        F.count(F.lit(1)).alias("activities"), km(F.sum("distance")).alias("total_km")
    )


def reconcile_local_vs_utc(spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Per athlete and year, km by Pacific calendar against km by UTC calendar."""
    return local_and_utc_years(runs(spark, data_dir), zone, ["athlete_id"])


def double_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outings recorded more than once, with the distance they add beyond their longest recording."""
    return outings.repeated_outings(runs(spark, data_dir))
