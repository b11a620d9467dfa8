"""Per-athlete calendar zone and goal.

Reports that run per athlete use the athlete's own time zone and yearly goal.
An athlete whose zone is missing or not a valid IANA name falls back to the
dashboard zone; a missing goal falls back to the default goal. Athletes that
own activities but have no profile row get both fallbacks.

The profile table is one row per athlete. Attaching it to activities is a
plain left join on athlete_id: Spark broadcasts it when its measured size is
under the broadcast threshold and otherwise sort-merges. Callers reduce the activities of an
athlete to sums first, so that one with a large share of all rows doesn't fill a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.zones import usable_zone
from paceline.settings import DASHBOARD_ZONE, GOAL_KM


def profiles(athletes: DataFrame, fallback_zone: str = DASHBOARD_ZONE, default_goal: float = GOAL_KM) -> DataFrame:
    """athlete_id, zone (usable), goal_km (double) for every athletes row."""
    return athletes.select(
        "athlete_id",
        usable_zone(F.col("time_zone"), fallback_zone).alias("zone"),
        F.coalesce(F.col("goal_km").cast("double"), F.lit(float(default_goal))).alias("goal_km"),
    )


def with_profile(
    activities: DataFrame,
    athletes: DataFrame,
    fallback_zone: str = DASHBOARD_ZONE,
    default_goal: float = GOAL_KM,
) -> DataFrame:
    """Activities with the owner's `zone` and `goal_km` columns, fallbacks applied."""
    prof = profiles(athletes, fallback_zone, default_goal)
    return activities.join(prof, "athlete_id", "left").select(
        *[F.col(c) for c in activities.columns if c != "athlete_id"],
        F.col("athlete_id"),
        F.coalesce(F.col("zone"), F.lit(fallback_zone)).alias("zone"),
        F.coalesce(F.col("goal_km"), F.lit(float(default_goal))).alias("goal_km"),
    )


def all_athlete_ids(activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Every athlete_id found in athletes or activities, once.

    Each side is reduced to distinct ids before the union, so the hot athlete
    is collapsed by partial aggregation before any shuffle.
    """
    return (
        athletes.select("athlete_id")
        .unionByName(activities.select("athlete_id"))
        .where(F.col("athlete_id").isNotNull())
        .distinct()
    )


def athlete_goals(
    activities: DataFrame, athletes: DataFrame, default_goal: float = GOAL_KM
) -> DataFrame:
    """athlete_id, goal_km for every athlete in athletes or activities."""
    ids = all_athlete_ids(activities, athletes)
    goals = athletes.select(
        "athlete_id", F.col("goal_km").cast("double").alias("_goal")
    )
    return ids.join(goals, "athlete_id", "left").select(
        "athlete_id", F.coalesce("_goal", F.lit(float(default_goal))).alias("goal_km")
    )
