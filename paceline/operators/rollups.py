"""Distance rollups over a calendar.

Input rows carry `start_date` and `distance`; the calendar is chosen with a
zone (a name, a per-row column such as a profile's `zone`, or 'UTC').
Distances are summed exactly as decimals in metres and turned into km as the
last step, so repeated rows count each time, nulls are ignored and a group
whose distances are all null sums to null.

Every rollup takes optional grouping `keys` (such as athlete_id). Grouping by
day first and windowing second keeps each running-total window partition to
at most 366 rows per key and year, and the group-by partially aggregates
before its shuffle, so one athlete owning many rows does not create a hot
reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import (
    day_of_year,
    local_date,
    monday_week,
    sunday_week,
    utc_date,
    year_of,
)

Keys = Sequence[str]


def calendar_day(zone: Column | str) -> Column:
    """Date of `start_date` in `zone` ('UTC' avoids the zone conversion)."""
    if isinstance(zone, str) and zone == "UTC":
        return utc_date("start_date")
    return local_date("start_date", zone)


def km(metres: Column) -> Column:
    """Metres (exact decimal) to km as double; null stays null."""
    return (metres / F.lit(1000)).cast("double")


def week_of(day: Column, week_start: str) -> Column:
    if week_start == "monday":
        return monday_week(day)
    if week_start == "sunday":
        return sunday_week(day)
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def weekly_distance(
    runs: DataFrame,
    zone: Column | str,
    week_start: str = "monday",
    keys: Keys = (),
    out: str = "weekly_distance",
) -> DataFrame:
    """keys, week, out: km per week; weeks without rows have no row."""
    week = week_of(calendar_day(zone), week_start).alias("week")
    return (
        runs.where(F.col("start_date").isNotNull())
        .groupBy(*keys, week)
        .agg(km(F.sum("distance")).alias(out))
    )


def quarter_start(ts: Column | str) -> Column:
    """The start of the quarter hour of UTC that holds an instant."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(900)))


def quarter_hours(runs: DataFrame, keys: Keys) -> DataFrame:
    """keys, start_date, distance: exact sums per quarter hour of UTC, null if all are null."""
    return runs.groupBy(*keys, quarter_start("start_date").alias("start_date")).agg(F.sum("distance").alias("distance"))


def daily_metres(runs: DataFrame, zone: Column | str, keys: Keys = ()) -> DataFrame:
    """keys, year, day_of_year, metres: exact daily sums per calendar day."""
    day = calendar_day(zone)
    dated = runs.where(F.col("start_date").isNotNull()).select(*keys, day.alias("_day"), "distance")
    return dated.groupBy(*keys, year_of("_day").alias("year"), day_of_year("_day").alias("day_of_year")).agg(
        F.sum("distance").alias("metres")
    )


def daily_distance(runs: DataFrame, zone: Column | str, keys: Keys = (), out: str = "total_distance") -> DataFrame:
    """keys, year, day_of_year, out: km per calendar day with rows."""
    return daily_metres(runs, zone, keys).select(*keys, "year", "day_of_year", km(F.col("metres")).alias(out))


def cumulative_distance(
    runs: DataFrame, zone: Column | str, keys: Keys = (), with_daily: bool = False
) -> DataFrame:
    """keys, year, day_of_year, [total_distance,] cumulative_distance.

    The running sum restarts each year and covers the days up to and including
    the row's day; it is null only while every daily total so far is null.
    """
    w = (
        Window.partitionBy(*keys, "year")
        .orderBy("day_of_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily = daily_metres(runs, zone, keys)
    cols = [*keys, "year", "day_of_year"]
    if with_daily:
        cols.append(km(F.col("metres")).alias("total_distance"))
    cols.append(km(F.sum("metres").over(w)).alias("cumulative_distance"))
    return daily.select(*cols)


def total_metres(runs: DataFrame, keys: Keys = ()) -> DataFrame:
    """keys, metres: exact sum; with no keys exactly one row (null when empty)."""
    return runs.groupBy(*keys).agg(F.sum("distance").alias("metres"))


def with_goal_line(
    curves: DataFrame, goal: DataFrame | float, keys: Keys = (), goal_days: int = 365
) -> DataFrame:
    """Curves with year as text plus a straight 'Target' series.

    The target runs from 0 km on day 0 to the goal on day `goal_days`. With no
    keys `goal` is a number; with keys it is a DataFrame of (keys, goal_km)
    listing the keys that get a target pair.
    """
    body = curves.select(
        *keys,
        F.col("year").cast("string").alias("year"),
        F.col("day_of_year").cast("bigint").alias("day_of_year"),
        F.col("cumulative_distance").cast("double").alias("cumulative_distance"),
    )
    if keys:
        owners = goal.select(*keys, F.col("goal_km").cast("double").alias("_goal"))
    else:
        owners = curves.sparkSession.range(1).select(F.lit(float(goal)).alias("_goal"))
    points = F.array(
        F.struct(F.lit(0).cast("bigint").alias("d"), F.lit(0.0).alias("km")),
        F.struct(F.lit(goal_days).cast("bigint").alias("d"), F.col("_goal").alias("km")),
    )
    target = owners.select(*keys, F.inline(points)).select(
        *keys,
        F.lit("Target").alias("year"),
        F.col("d").alias("day_of_year"),
        F.col("km").alias("cumulative_distance"),
    )
    return target.unionByName(body)
