"""The dashboard's reports: one local calendar (US/Pacific), all athletes together.

The half-year is [2025-01-01, 2025-07-01) in local dates and the history
behind the cumulative chart starts on 2020-01-01. Pace figures count the runs of
the year up to the day before their date `as_of`, against a 2000 km goal.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.calendar import day_number
from paceline.operators import pace, rollups
from paceline.operators.filters import local_date_between, year_start
from paceline.plans.common import runs
from paceline.settings import AS_OF, DASHBOARD_ZONE, GOAL_KM, HALF_YEAR, HISTORY


def _runs_between(spark: SparkSession, data_dir: str, zone: str, period: tuple[date, date]) -> DataFrame:
    return local_date_between(runs(spark, data_dir), period[0], period[1], zone)


def weekly_distance_local(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, period: tuple[date, date] = HALF_YEAR
) -> DataFrame:
    """km per local Monday week over the half-year, ordered by week (the weekly bar chart)."""
    rows = _runs_between(spark, data_dir, zone, period)
    return rollups.weekly_distance(rows, zone, "monday").orderBy("week")


def daily_distance_local(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, period: tuple[date, date] = HISTORY
) -> DataFrame:
    """km per local calendar day over the history: year, day_of_year, total_distance."""
    return rollups.daily_distance(_runs_between(spark, data_dir, zone, period), zone)


def cumulative_distance_local(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, period: tuple[date, date] = HISTORY
) -> DataFrame:
    """Running km through each local year, restarting every year (the year-over-year chart)."""
    return rollups.cumulative_distance(_runs_between(spark, data_dir, zone, period), zone)


def cumulative_with_goal(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, goal_km: float = GOAL_KM
) -> DataFrame:
    """The cumulative curves with year as text plus the straight 'Target' series."""
    return rollups.with_goal_line(cumulative_distance_local(spark, data_dir, zone), goal_km)


def _year_total(spark: SparkSession, data_dir: str, zone: str, as_of: date) -> DataFrame:
    return rollups.total_metres(_runs_between(spark, data_dir, zone, (year_start(as_of), as_of)))


def period_total(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, period: tuple[date, date] = HALF_YEAR
) -> DataFrame:
    """Total km over the local half-year; exactly one row, null when nothing matches."""
    return rollups.total_metres(_runs_between(spark, data_dir, zone, period)).select(
        rollups.km(F.col("metres")).alias("current_year_distance")
    )


def goal_pace(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, goal_km: float = GOAL_KM, as_of: date = AS_OF
) -> DataFrame:
    """Projection and daily/weekly/monthly needs against the goal."""
    totals = _year_total(spark, data_dir, zone, as_of)
    return pace.dashboard_pace(totals, goal_km, elapsed=day_number(as_of)).drop("goal_km")


def needed_per_run(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, goal_km: float = GOAL_KM, as_of: date = AS_OF
) -> DataFrame:
    """Distance needed per run at 7, 6, 5 and 4 runs a week."""
    return pace.needed_per_run(_year_total(spark, data_dir, zone, as_of), goal_km, elapsed=day_number(as_of))


def progress_report(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE, goal_km: float = GOAL_KM, as_of: date = AS_OF
) -> DataFrame:
    """The nine-line progress text, half-even rounding."""
    return pace.progress_report(_year_total(spark, data_dir, zone, as_of), goal_km, elapsed=day_number(as_of))
