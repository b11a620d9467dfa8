"""Per-athlete reports: each athlete's own zone and goal.

Every athlete is reported in their own local calendar (their time_zone when
it is a valid IANA name, else US/Pacific) and against their own goal_km
(2000 when missing). Reports with one row per athlete cover every athlete_id
found in athletes or activities, with null figures for athletes without runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.calendar import day_number, elapsed_days, remaining_days
from paceline.operators import pace, rollups
from paceline.operators.filters import local_date_between, near_dates, utc_on_or_after, year_start
from paceline.operators.profiles import athlete_goals, with_profile
from paceline.plans.common import activities, athletes, runs
from paceline.settings import AS_OF, HALF_YEAR, HISTORY, UTC_HISTORY_START

KEY = ["athlete_id"]


def local_runs(spark: SparkSession, data_dir: str, period: tuple[date, date]) -> DataFrame:
    """Distance per athlete and quarter hour, with the owner's zone and goal, where the local date is in `period`.

    Zones differ from UTC by whole quarter hours, so each one lies within a
    local day. Summing first leaves an athlete with many runs no more rows to
    join and group than the period has quarter hours.
    """
    quarters = rollups.quarter_hours(near_dates(runs(spark, data_dir), *period), KEY)
    rows = with_profile(quarters, athletes(spark, data_dir))
    return local_date_between(rows, period[0], period[1], F.col("zone"))


def weekly_distance_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """km per athlete and local Monday week over the half-year."""
    return rollups.weekly_distance(local_runs(spark, data_dir, HALF_YEAR), F.col("zone"), "monday", KEY)


def daily_distance_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """km per athlete and local day over the history."""
    return rollups.daily_distance(local_runs(spark, data_dir, HISTORY), F.col("zone"), KEY)


def cumulative_distance_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's running km through every local year."""
    return rollups.cumulative_distance(local_runs(spark, data_dir, HISTORY), F.col("zone"), KEY)


def cumulative_with_goal_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-athlete curves with year as text, plus each athlete's own target line."""
    curves = cumulative_distance_by_athlete(spark, data_dir)
    goals = athlete_goals(activities(spark, data_dir), athletes(spark, data_dir))
    owners = curves.select("athlete_id").distinct().join(goals, "athlete_id", "left")
    return rollups.with_goal_line(curves, owners, KEY)


def _everyone(spark: SparkSession, data_dir: str) -> DataFrame:
    """athlete_id, goal_km for every athlete in athletes or activities."""
    return athlete_goals(activities(spark, data_dir), athletes(spark, data_dir))


def local_totals(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """athlete_id, goal_km, metres: every athlete's runs of the local year before `as_of`."""
    sums = rollups.total_metres(local_runs(spark, data_dir, (year_start(as_of), as_of)), KEY)
    return _everyone(spark, data_dir).join(sums, "athlete_id", "left")


def ytd_totals(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """athlete_id, goal_km, metres: UTC year-to-date run totals for every athlete."""
    sums = rollups.total_metres(utc_on_or_after(runs(spark, data_dir), year_start(as_of)), KEY)
    return _everyone(spark, data_dir).join(sums, "athlete_id", "left")


def period_total_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Each athlete's km of the local year before `as_of`, null without runs."""
    return local_totals(spark, data_dir, as_of).select(
        "athlete_id", rollups.km(F.col("metres")).alias("current_year_distance")
    )


def year_to_date_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Each athlete's UTC year-to-date km with the shared day counters."""
    return ytd_totals(spark, data_dir, as_of).select(
        "athlete_id",
        rollups.km(F.col("metres")).alias("total_distance"),
        F.lit(elapsed_days(as_of)).cast("bigint").alias("day_of_year"),
        F.lit(remaining_days(as_of)).cast("bigint").alias("days_remaining"),
    )


def goal_pace_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Dashboard pace per athlete against their own goal."""
    return pace.dashboard_pace(local_totals(spark, data_dir, as_of), "goal_km", KEY, day_number(as_of)).drop("weeks_left", "months_left")


def needed_per_run_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Distance needed per run at 7, 6, 5, 4 runs a week, per athlete."""
    return pace.needed_per_run(local_totals(spark, data_dir, as_of), "goal_km", KEY, day_number(as_of))


def calendar_pace_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """UTC calendar pace per athlete against their own goal."""
    out = pace.calendar_pace(ytd_totals(spark, data_dir, as_of), elapsed_days(as_of), remaining_days(as_of), "goal_km", KEY)
    return out.drop("day_of_year", "days_remaining", "weeks_remaining", "months_remaining")


def progress_report_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The nine-line progress text per athlete, own zone and goal."""
    return pace.progress_report(local_totals(spark, data_dir, as_of), "goal_km", KEY, day_number(as_of))


def status_text_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """The six-line UTC status text per athlete against their own goal."""
    return pace.status_text(ytd_totals(spark, data_dir, as_of), elapsed_days(as_of), remaining_days(as_of), "goal_km", KEY)


def goal_on_track_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """On/off track for the yearly goal from the dashboard projection."""
    return pace.on_track(local_totals(spark, data_dir, as_of), "goal_km", KEY, day_number(as_of))


def weekly_distance_utc_by_athlete(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """km per athlete and Sunday UTC week from 1 January of the as-of year, ordered."""
    rows = utc_on_or_after(runs(spark, data_dir), year_start(as_of))
    return rollups.weekly_distance(rows, "UTC", "sunday", KEY, out="total_distance").orderBy("athlete_id", "week")


def cumulative_distance_utc_by_athlete(spark: SparkSession, data_dir: str, start: date = UTC_HISTORY_START) -> DataFrame:
    """Per athlete, daily and running km through each UTC year from `start`."""
    rows = utc_on_or_after(runs(spark, data_dir), start)
    return rollups.cumulative_distance(rows, "UTC", KEY, with_daily=True)

