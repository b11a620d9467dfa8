"""An athlete's running year in figures: totals, longest run, best week, longest streak.

Runs are first summed per quarter hour, which no zone's local day divides, and
then per local day. The windows that follow hold at most the 366 days of one year.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import monday_week, year_of
from paceline.operators.rollups import calendar_day, km, quarter_start

# What a sum over several runs keeps of each measure.
_TOTALS = {
    "runs": F.sum,
    "distance": F.sum,
    "moving_time": F.sum,
    "total_elevation_gain": F.sum,
    "longest": F.max,
}


def _totals() -> list[Column]:
    return [combine(name).alias(name) for name, combine in _TOTALS.items()]


def quarter_hour_totals(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, start_date and the combined measures of the runs that start within each quarter hour."""
    single = runs.withColumns({"runs": F.lit(1).cast("bigint"), "longest": F.col("distance")})
    return single.groupBy(*keys, quarter_start("start_date").alias("start_date")).agg(*_totals())


def _earliest_of_largest(value: Column, day: Column) -> Column:
    """(value, days): the largest non-null `value` and minus the day number of its earliest `day`."""
    return F.max(F.when(value.isNotNull(), F.struct(value.alias("value"), (-F.unix_date(day)).alias("days"))))


def year_in_review(quarters: DataFrame, zone: Column | str, keys: Sequence[str]) -> DataFrame:
    """One row per key and local year with runs, from `quarter_hour_totals`.

    A week counts with its days of that year only, so the Monday of the best
    week may lie in the year before. A streak is a row of days with a run each,
    whatever its distance. Equal weeks and streaks go to the earliest. A total
    without any value is null.
    """
    days = quarters.groupBy(*keys, calendar_day(zone).alias("day")).agg(*_totals()).withColumn("year", year_of("day"))
    year = [*keys, "year"]
    # consecutive days share the same difference between date and position
    position = F.row_number().over(Window.partitionBy(*year).orderBy("day"))
    days = days.withColumns({"week": monday_week("day"), "streak": F.date_sub("day", position)})
    streak = Window.partitionBy(*year, "streak")
    days = days.withColumns({
        "week_metres": F.sum("distance").over(Window.partitionBy(*year, "week")),
        "streak_days": F.count("*").over(streak),
        "streak_start": F.min("day").over(streak),
    })
    best = days.groupBy(*year).agg(
        *_totals(),
        _earliest_of_largest(F.col("week_metres"), F.col("week")).alias("best_week"),
        _earliest_of_largest(F.col("streak_days"), F.col("streak_start")).alias("best_streak"),
    )
    return best.select(
        *year,
        "runs",
        km(F.col("distance")).alias("km"),
        (F.col("moving_time").cast("double") / 3600).alias("hours"),
        F.col("total_elevation_gain").cast("double").alias("climb_m"),
        km(F.col("longest")).alias("longest_km"),
        F.date_from_unix_date(-F.col("best_week.days")).alias("best_week"),
        km(F.col("best_week.value")).alias("best_week_km"),
        F.col("best_streak.value").alias("streak_days"),
        F.date_from_unix_date(-F.col("best_streak.days")).alias("streak_start"),
    )
