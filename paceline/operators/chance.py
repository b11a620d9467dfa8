"""How likely a goal is, if the days to come are like those of the past year.

The distance still to come is a sum of independent draws from the athlete's own
daily distances. Which days are drawn how often doesn't depend on the athlete,
so one table of draw counts serves everybody, and the possible totals of many
athletes are one matrix product.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.rollups import calendar_day

# The error of an estimated probability is normal with a deviation of at most
# 0.5 / sqrt(_FUTURES) = 0.0035.
_FUTURES = 20_000
# Athletes whose futures are held in memory at once.
_ATHLETES = 64
# Totals this much below the goal, in metres, count as reaching it: more than
# the rounding of a sum, less than anybody measures.
_ROUNDING = 0.01


@lru_cache(maxsize=1)
def draw_counts(days: int, draws: int) -> np.ndarray:
    """For each possible future, how often each of `days` days is drawn in `draws` draws."""
    drawn = np.random.default_rng(2025).integers(0, days, (_FUTURES, draws)) + days * np.arange(_FUTURES)[:, None]
    return np.bincount(drawn.ravel(), minlength=_FUTURES * days).reshape(_FUTURES, days).astype(np.float64)


def goal_odds(daily: np.ndarray, so_far: np.ndarray, goal: np.ndarray, draws: int) -> np.ndarray:
    """chance, low and high (10 % and 90 % quantile) of each row's total, all in metres."""
    totals = draw_counts(daily.shape[1], draws) @ daily.T + so_far
    reached = (totals >= goal - _ROUNDING).mean(axis=0)
    low, high = np.quantile(totals, [0.1, 0.9], axis=0, method="inverted_cdf")
    return np.column_stack([reached, low, high])


def daily_distances(runs: DataFrame, zone: Column | str, keys: list[str], days: int) -> DataFrame:
    """keys, daily: the metres of `days` days in ascending order, 0 for those without a distance."""
    per_day = runs.groupBy(*keys, calendar_day(zone).alias("day")).agg(F.coalesce(F.sum("distance").cast("double"), F.lit(0.0)).alias("metres"))
    found = per_day.groupBy(*keys).agg(F.collect_list("metres").alias("found"))
    rest = F.array_repeat(F.lit(0.0), F.lit(days) - F.size("found"))
    return found.select(*keys, F.sort_array(F.concat("found", rest)).alias("daily"))


def with_goal_odds(athletes: DataFrame, draws: int) -> DataFrame:
    """Add `odds` (chance, low_km, high_km) to rows with daily (metres), total_km and goal_km."""

    @F.pandas_udf("chance double, low_km double, high_km double")
    def odds(daily: pd.Series, total_km: pd.Series, goal_km: pd.Series) -> pd.DataFrame:
        parts = [np.empty((0, 3))]
        for start in range(0, len(daily), _ATHLETES):
            part = slice(start, start + _ATHLETES)
            parts.append(goal_odds(np.stack(daily[part]), total_km[part].to_numpy() * 1000, goal_km[part].to_numpy() * 1000, draws))
        found = np.concatenate(parts)
        return pd.DataFrame({"chance": found[:, 0], "low_km": found[:, 1] / 1000, "high_km": found[:, 2] / 1000})

    return athletes.withColumn("odds", odds("daily", "total_km", "goal_km"))
