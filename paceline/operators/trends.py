"""Year-over-year readings of the distance history.

All of these start from daily (or per-year) totals, so the heavy work is one
partially aggregated group-by over the activity rows; the windows that follow
run over at most 366 rows per athlete and year.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import local_date, monday_week, utc_date, year_of
from paceline.operators.rollups import daily_metres, km

Keys = Sequence[str]


def year_to_day(runs: DataFrame, zone: Column | str, last_day: int, latest_year: int, keys: Keys = ()) -> DataFrame:
    """keys, year, km_to_day, vs_latest_km: km up to day `last_day` of each year.

    vs_latest_km compares each year with `latest_year` of the same key; it is
    null when either side is null or the key has no such latest year.
    """
    daily = daily_metres(runs, zone, keys).where(F.col("day_of_year") <= last_day)
    per_year = daily.groupBy(*keys, "year").agg(F.sum("metres").alias("metres"))
    latest = F.max(F.when(F.col("year") == latest_year, F.col("metres"))).over(Window.partitionBy(*keys))
    return per_year.select(
        *keys,
        "year",
        km(F.col("metres")).alias("km_to_day"),
        km(F.col("metres") - latest).alias("vs_latest_km"),
    )


def goal_reached(runs: DataFrame, zone: Column | str, goal_km: Column, keys: Keys = ()) -> DataFrame:
    """keys, year, year_km, goal_day: first day the year's running total reached the goal.

    `goal_km` is a column of `runs` (constant per key).
    """
    dated = runs.withColumn("_goal_m", goal_km.cast("decimal(20,3)") * F.lit(1000))
    daily = daily_metres(dated, zone, list(keys) + ["_goal_m"])
    w = Window.partitionBy(*keys, "year").orderBy("day_of_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("_cum", F.sum("metres").over(w))
    return running.groupBy(*keys, "year").agg(
        km(F.sum("metres")).alias("year_km"),
        F.min(F.when(F.col("_cum") >= F.col("_goal_m"), F.col("day_of_year"))).cast("bigint").alias("goal_day"),
    )


def local_and_utc_years(runs: DataFrame, zone: str, keys: Keys = ()) -> DataFrame:
    """keys, year, local_km, utc_km, diff_km: per-year km by local and by UTC calendar.

    Each row is counted once under its local year and once under its UTC year;
    null distances and missing sides count as 0.
    """
    rows = runs.where(F.col("start_date").isNotNull())
    sides = F.array(
        F.struct(F.lit("local").alias("side"), year_of(local_date("start_date", zone)).alias("year")),
        F.struct(F.lit("utc").alias("side"), year_of(utc_date("start_date")).alias("year")),
    )
    both = rows.select(*keys, "distance", F.inline(sides))
    summed = both.groupBy(*keys, "year").agg(
        F.sum(F.when(F.col("side") == "local", F.col("distance"))).alias("_l"),
        F.sum(F.when(F.col("side") == "utc", F.col("distance"))).alias("_u"),
    )
    local_km = F.coalesce(km(F.col("_l")), F.lit(0.0))
    utc_km = F.coalesce(km(F.col("_u")), F.lit(0.0))
    return summed.select(*keys, "year", local_km.alias("local_km"), utc_km.alias("utc_km"), (local_km - utc_km).alias("diff_km"))


def weekly_active_approx(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """week (UTC Monday), active_athletes: HyperLogLog++ estimate of distinct athletes."""
    rows = runs.where(F.col("start_date").isNotNull())
    return rows.groupBy(monday_week(utc_date("start_date")).alias("week")).agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("active_athletes")
    )


def total_percentiles(totals: DataFrame, value: str, percentiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """percentile, <value>: approximate percentiles of a per-key total (nulls left out).

    Uses Spark's mergeable quantile sketch, so the result is one aggregate
    over all keys with no global sort; its rank error is about 1/accuracy.
    """
    probs = F.array(*[F.lit(float(p)) for p in percentiles])
    agg = totals.where(F.col(value).isNotNull()).agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(probs.alias("percentile"), F.col("_q").alias(value))
    return agg.select(F.inline(pairs)).select(F.col("percentile").cast("double"), F.col(value).cast("double"))
