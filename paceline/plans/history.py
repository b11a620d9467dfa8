"""Readings of each athlete's history: prior years, goal days, trends, forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import chance, forecast, pace, review, trends
from paceline.operators.filters import local_date_between, near_dates
from paceline.session import work_root
from paceline.operators.profiles import athlete_goals, with_profile
from paceline.plans.athletes import local_totals, local_runs
from paceline.plans.common import activities, athletes, runs
from paceline.operators.rollups import km
from paceline.settings import AS_OF, DASHBOARD_YEAR_DAYS, FROZEN_DAYS_ELAPSED, HALF_YEAR, HISTORY

KEY = ["athlete_id"]


def _last_day(period: tuple[date, date]) -> tuple[int, int]:
    """Day of year and year of the last day of a half-open period."""
    last = period[1] - timedelta(days=1)
    return last.timetuple().tm_yday, last.year


def same_day_prior_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's km up to the as-of day of year in every year, against the latest year."""
    day, year = _last_day(HISTORY)
    rows = local_runs(spark, data_dir, HISTORY)
    return trends.year_to_day(rows, F.col("zone"), day, year, KEY)


def goal_reached_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and local year: year km and the first day the goal was reached."""
    rows = local_runs(spark, data_dir, HISTORY)
    return trends.goal_reached(rows, F.col("zone"), F.col("goal_km"), KEY)


def weekly_active_athletes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct running athletes per UTC Monday week (within 1% typical error)."""
    return trends.weekly_active_approx(runs(spark, data_dir))


def ytd_distance_percentiles(spark: SparkSession, data_dir: str, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of athletes' half-year km."""
    totals = local_totals(spark, data_dir).select("athlete_id", km(F.col("metres")).alias("distance_km"))
    return trends.total_percentiles(totals, "distance_km", percentiles)


def year_end_forecast(spark: SparkSession, data_dir: str, prior_years: float | None = None) -> DataFrame:
    """Forecast each athlete's total for the current year from past years' growth.

    Past complete local years of the history train the growth ratio; the
    current year's km up to the last day of the half-year is projected with it.
    The shrinkage strength is chosen on the last complete year unless given.
    """
    day, year = _last_day(HALF_YEAR)
    progress = forecast.year_progress(local_runs(spark, data_dir, HISTORY), F.col("zone"), day, KEY)
    everyone = athlete_goals(activities(spark, data_dir), athletes(spark, data_dir))
    train = (HISTORY[0].year, year - 1)
    work_root(spark)
    # One row per athlete and year: small next to the activities, and used several times.
    progress = progress.checkpoint()
    if prior_years is None:
        prior_years = forecast.choose_prior(progress, train[0], train[1], KEY)
    return forecast.forecast(progress, everyone, train, year, KEY, prior_years)


def year_end_forecast_error(spark: SparkSession, data_dir: str, prior_years: float | None = None) -> DataFrame:
    """Held-out check of the forecast: train on the years before the last complete one, test on it.

    One row: the forecast's mean absolute error in km over the test year's
    athletes, the same for a fixed-ratio projection (to-day km * 365 / day),
    and the number of athlete-years scored.
    """
    day, year = _last_day(HALF_YEAR)
    work_root(spark)
    progress = forecast.year_progress(local_runs(spark, data_dir, HISTORY), F.col("zone"), day, KEY).checkpoint()
    naive = 365.0 / day
    return forecast.forecast_error(progress, (HISTORY[0].year, year - 2), year - 1, KEY, naive, prior_years)


def goal_pace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's total, projection and daily need as the dashboard would have shown them every Monday."""
    rows = local_runs(spark, data_dir, HISTORY)
    return pace.weekly_history(rows, F.col("zone"), HISTORY, KEY)


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's local years: runs, km, hours, climb, longest run, best week and longest daily streak."""
    quarters = review.quarter_hour_totals(near_dates(runs(spark, data_dir), *HISTORY), KEY)
    rows = local_date_between(with_profile(quarters, athletes(spark, data_dir)), *HISTORY, F.col("zone"))
    return review.year_in_review(rows, F.col("zone"), KEY)


def goal_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's chance of reaching their goal, and the likely range of their year's km.

    The days left run like days drawn at random from the athlete's past year.
    low_km and high_km are exceeded with 90 % and 10 % probability.
    """
    past_year = (AS_OF.replace(year=AS_OF.year - 1), AS_OF)
    days = (past_year[1] - past_year[0]).days
    daily = chance.daily_distances(local_runs(spark, data_dir, past_year), F.col("zone"), KEY, days)
    totals = local_totals(spark, data_dir).select("athlete_id", "goal_km", F.coalesce(km(F.col("metres")), F.lit(0.0)).alias("total_km"))
    rest = F.coalesce("daily", F.array_repeat(F.lit(0.0), days)).alias("daily")
    rows = totals.join(daily, "athlete_id", "left").select("athlete_id", "goal_km", "total_km", rest)
    return chance.with_goal_odds(rows, DASHBOARD_YEAR_DAYS - FROZEN_DAYS_ELAPSED).select("athlete_id", "goal_km", "total_km", "odds.*")
