"""The ad-hoc status queries: UTC calendar, open-ended history, as-of date.

They count runs from 1 January of the as-of year (or from 2020 for the
cumulative history) with no upper bound, and evaluate pace with the real day
counters of the as-of date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.calendar import elapsed_days, remaining_days
from paceline.operators import pace, rollups
from paceline.operators.filters import utc_on_or_after, year_start
from paceline.plans.common import runs
from paceline.settings import AS_OF, GOAL_KM, UTC_HISTORY_START


def _ytd_runs(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return utc_on_or_after(runs(spark, data_dir), year_start(as_of))


def weekly_distance_utc_sunday(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """km per Sunday-starting UTC week from 1 January of the as-of year, ordered by week."""
    rows = _ytd_runs(spark, data_dir, as_of)
    return rollups.weekly_distance(rows, "UTC", "sunday", out="total_distance").orderBy("week")


def daily_distance_utc(spark: SparkSession, data_dir: str, start: date = UTC_HISTORY_START) -> DataFrame:
    """km per UTC day from `start` with no end: year, day_of_year, total_distance."""
    return rollups.daily_distance(utc_on_or_after(runs(spark, data_dir), start), "UTC")


def cumulative_distance_utc(spark: SparkSession, data_dir: str, start: date = UTC_HISTORY_START) -> DataFrame:
    """Daily and running km per UTC year from `start`, no end date."""
    return rollups.cumulative_distance(utc_on_or_after(runs(spark, data_dir), start), "UTC", with_daily=True)


def _ytd_total(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return rollups.total_metres(_ytd_runs(spark, data_dir, as_of))


def year_to_date_total(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """UTC year-to-date km with days elapsed (0-based) and days remaining (today included)."""
    return _ytd_total(spark, data_dir, as_of).select(
        rollups.km(F.col("metres")).alias("total_distance"),
        F.lit(elapsed_days(as_of)).cast("bigint").alias("day_of_year"),
        F.lit(remaining_days(as_of)).cast("bigint").alias("days_remaining"),
    )


def calendar_pace(spark: SparkSession, data_dir: str, as_of: date = AS_OF, goal_km: float = GOAL_KM) -> DataFrame:
    """Daily average, end-of-year projection and needs with leap-aware day counters."""
    return pace.calendar_pace(
        _ytd_total(spark, data_dir, as_of), elapsed_days(as_of), remaining_days(as_of), goal_km
    )


def status_text(spark: SparkSession, data_dir: str, as_of: date = AS_OF, goal_km: float = GOAL_KM) -> DataFrame:
    """The six-line status text, rounded half away from zero."""
    return pace.status_text(_ytd_total(spark, data_dir, as_of), elapsed_days(as_of), remaining_days(as_of), goal_km)
