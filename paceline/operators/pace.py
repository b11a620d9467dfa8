"""Goal pace projections and progress texts.

Two conventions exist side by side and both are kept:

* dashboard: local year-to-date total T, the day of the year e (182 on 1 July) in a
  fixed 365-day year, r = 365 - e; figures rounded half to even with two
  decimals;
* calendar: UTC year-to-date total, e = days since 1 January (0-based),
  r = days left including today, leap-aware; figures rounded half away from
  zero with trailing zeros dropped.

Inputs are per-key totals with an exact `metres` column and a goal (a column
name or a number). Nothing is clamped: past the goal the needs go negative.
Zero divisors give null for the affected figures only.
"""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.numbers import even_text, exact_ratio, goal_metres_left, up_text
from paceline.operators.rollups import calendar_day, km
from paceline.settings import (
    DASHBOARD_YEAR_DAYS,
    DAYS_PER_MONTH,
    FROZEN_DAYS_ELAPSED,
    GOAL_KM,
    RUNS_PER_WEEK,
)

Keys = Sequence[str]

# Labels of the progress texts ("twΩm" as in the reports; Ω is U+03A9).
_GOAL_WORD = "twΩm"


def _goal(goal: Column | str | float) -> Column:
    if isinstance(goal, Column):
        return goal
    if isinstance(goal, str):
        return F.col(goal)
    return F.lit(float(goal))


def dashboard_pace(
    totals: DataFrame,
    goal: Column | str | float = GOAL_KM,
    keys: Keys = (),
    elapsed: int = FROZEN_DAYS_ELAPSED,
    year_days: int = DASHBOARD_YEAR_DAYS,
) -> DataFrame:
    """keys, goal_km, total_km, projection, daily/weekly/monthly needs, weeks/months left."""
    g = _goal(goal).cast("double")
    t = km(F.col("metres"))
    r = year_days - elapsed
    daily = F.try_divide(g - t, F.lit(float(r)))
    return totals.select(
        *keys,
        g.alias("goal_km"),
        t.alias("total_km"),
        F.try_divide(t * F.lit(float(year_days)), F.lit(float(elapsed))).alias("projection"),
        daily.alias("daily_needed"),
        (daily * 7).alias("weekly_needed"),
        (daily * DAYS_PER_MONTH).alias("monthly_needed"),
        F.try_divide(F.lit(float(r)), F.lit(7.0)).alias("weeks_left"),
        F.try_divide(F.lit(float(r)), F.lit(DAYS_PER_MONTH)).alias("months_left"),
    )


def weekly_history(
    runs: DataFrame, zone: Column | str, period: tuple[date, date], keys: Keys, year_days: int = DASHBOARD_YEAR_DAYS
) -> DataFrame:
    """keys, report_date, total_km, projection, daily_needed on every Monday of `period`.

    A report counts the runs of its year up to the day before it. Years without
    any run have no reports, weeks without runs do. `runs` carries goal_km.
    """
    day = calendar_day(zone)
    owner = [*keys, "goal_km", "year"]
    weeks = runs.groupBy(*keys, "goal_km", F.year(day).alias("year"), F.next_day(day, "Mon").alias("report_date")).agg(
        F.sum("distance").alias("metres")
    )
    first = F.next_day(F.make_date(F.col("year") - 1, F.lit(12), F.lit(31)), "Mon")
    last = F.make_date("year", F.lit(12), F.lit(31))
    mondays = weeks.select(*owner).distinct().select(*owner, F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("report_date"))
    reports = mondays.join(weeks, [*owner, "report_date"], "left").where(
        (F.col("report_date") >= F.lit(period[0])) & (F.col("report_date") < F.lit(period[1]))
    )
    total = km(F.sum("metres").over(Window.partitionBy(*owner).orderBy("report_date")))
    elapsed = F.dayofyear("report_date")
    return reports.withColumn("total_km", total).select(
        *keys,
        "report_date",
        "total_km",
        (F.col("total_km") * year_days / elapsed).alias("projection"),
        F.try_divide(F.col("goal_km") - F.col("total_km"), (year_days - elapsed).cast("double")).alias("daily_needed"),
    )


def needed_per_run(
    totals: DataFrame,
    goal: Column | str | float = GOAL_KM,
    keys: Keys = (),
    elapsed: int = FROZEN_DAYS_ELAPSED,
    year_days: int = DASHBOARD_YEAR_DAYS,
    runs_per_week: Sequence[int] = RUNS_PER_WEEK,
) -> DataFrame:
    """keys, runs_per_week, needed_km = (G - T) * 7 / (r * n), one row per plan."""
    g = _goal(goal).cast("double")
    r = year_days - elapsed
    plans = F.explode(F.array(*[F.lit(n) for n in runs_per_week])).alias("runs_per_week")
    return totals.select(*keys, g.alias("_g"), km(F.col("metres")).alias("_t"), plans).select(
        *keys,
        F.col("runs_per_week").cast("int"),
        F.try_divide((F.col("_g") - F.col("_t")) * 7, F.lit(float(r)) * F.col("runs_per_week")).alias("needed_km"),
    )


def calendar_pace(
    totals: DataFrame, elapsed: int, remaining: int, goal: Column | str | float = GOAL_KM, keys: Keys = ()
) -> DataFrame:
    """keys, total_distance, day_of_year, days_remaining and the calendar pace figures."""
    g = _goal(goal).cast("double")
    t = km(F.col("metres"))
    e = F.lit(elapsed).cast("bigint")
    r = F.lit(remaining).cast("bigint")
    avg = F.try_divide(t, e.cast("double"))
    daily = F.try_divide(g - t, r.cast("double"))
    return totals.select(
        *keys,
        t.alias("total_distance"),
        e.alias("day_of_year"),
        r.alias("days_remaining"),
        avg.alias("daily_average"),
        (avg * r + t).alias("end_of_year_pace"),
        daily.alias("daily_needed_km"),
        (daily * 7).alias("weekly_needed_km"),
        F.try_divide(r.cast("double"), F.lit(7.0)).alias("weeks_remaining"),
        (daily * DAYS_PER_MONTH).alias("monthly_needed_km"),
        F.try_divide(r.cast("double"), F.lit(DAYS_PER_MONTH)).alias("months_remaining"),
    )


def progress_report(
    totals: DataFrame,
    goal: Column | str | float = GOAL_KM,
    keys: Keys = (),
    elapsed: int = FROZEN_DAYS_ELAPSED,
    year_days: int = DASHBOARD_YEAR_DAYS,
    runs_per_week: Sequence[int] = RUNS_PER_WEEK,
) -> DataFrame:
    """keys, report: the dashboard's nine-line text, half-even, null when T is null.

    On the last day (`elapsed` equal to `year_days`) nothing is left to divide
    by, so the lines on what is still needed are left out.
    """
    m = F.col("metres")
    left = goal_metres_left(_goal(goal), m)
    r = year_days - elapsed
    # Every figure is an exact ratio of metres: /1000 turns metres into km.
    total = exact_ratio(m, 1, 1000)
    pace = exact_ratio(m, year_days, elapsed * 1000)
    daily = exact_ratio(left, 1, r * 1000)
    weekly = exact_ratio(left, 7, r * 1000)
    monthly = exact_ratio(left, 61, r * 2000)  # 30.5 days = 61 / 2
    weeks_left = exact_ratio(F.lit(r), 1, 7)
    months_left = exact_ratio(F.lit(r), 2, 61)
    lines = [
        F.concat(F.lit("Current year KMs: "), even_text(total), F.lit(" KM")),
        F.concat(F.lit("Current end of year KM pace: "), even_text(pace), F.lit(" KM")),
        F.lit(""),
        F.concat(
            F.lit(f"Daily needed KMs for {_GOAL_WORD}: "),
            even_text(daily),
            F.lit(f" KM ({r} days left) at {runs_per_week[0]} runs per week"),
        ),
    ]
    for n in runs_per_week[1:]:
        per_run = exact_ratio(left, 7, r * n * 1000)
        lines.append(F.concat(F.lit("\t"), even_text(per_run), F.lit(f" KM at {n} runs per week")))
    lines += [
        F.concat(
            F.lit(f"Weekly needed KMs for {_GOAL_WORD}: "),
            even_text(weekly),
            F.lit(" KM ("),
            even_text(weeks_left),
            F.lit(" weeks left)"),
        ),
        F.concat(
            F.lit(f"Monthly needed KMs for {_GOAL_WORD}: "),
            even_text(monthly),
            F.lit(" KM ("),
            even_text(months_left),
            F.lit(" months left)"),
        ),
    ]
    report = F.when(m.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws("\n", *lines))
    return totals.select(*keys, report.alias("report"))


def status_text(
    totals: DataFrame, elapsed: int, remaining: int, goal: Column | str | float = GOAL_KM, keys: Keys = ()
) -> DataFrame:
    """keys, status: the six-line calendar text, half away from zero, trailing zeros dropped.

    Null when the total is null or no day has elapsed (the daily average is undefined).
    """
    m = F.col("metres")
    left = goal_metres_left(_goal(goal), m)
    e, r = elapsed, remaining
    if e == 0:
        return totals.select(*keys, F.lit(None).cast("string").alias("status"))
    total = exact_ratio(m, 1, 1000)
    pace = exact_ratio(m, r + e, e * 1000)  # (T / e) * r + T
    daily = exact_ratio(left, 1, r * 1000)
    weekly = exact_ratio(left, 7, r * 1000)
    monthly = exact_ratio(left, 61, r * 2000)
    lines = [
        F.concat(F.lit("Current KMs: "), up_text(total), F.lit("KM")),
        F.concat(F.lit("Current end of year KM pace: "), up_text(pace), F.lit("KM")),
        F.lit(""),
        F.concat(
            F.lit(f"Daily needed KMs for {_GOAL_WORD}: "),
            up_text(daily),
            F.lit("KM ("),
            up_text(exact_ratio(F.lit(r), 1, 1)),
            F.lit(" days left)"),
        ),
        F.concat(
            F.lit(f"Weekly needed KMs for {_GOAL_WORD}: "),
            up_text(weekly),
            F.lit("KM ("),
            up_text(exact_ratio(F.lit(r), 1, 7)),
            F.lit(" weeks left)"),
        ),
        F.concat(
            F.lit(f"Monthly needed KMs for {_GOAL_WORD}: "),
            up_text(monthly),
            F.lit("KM ("),
            up_text(exact_ratio(F.lit(r), 2, 61)),
            F.lit(" months left)"),
        ),
    ]
    status = F.when(m.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws("\n", *lines))
    return totals.select(*keys, status.alias("status"))


def on_track(
    totals: DataFrame,
    goal: Column | str | float = GOAL_KM,
    keys: Keys = (),
    elapsed: int = FROZEN_DAYS_ELAPSED,
    year_days: int = DASHBOARD_YEAR_DAYS,
) -> DataFrame:
    """keys, goal_km, projection, on_track, shortfall_km from the dashboard projection."""
    g = _goal(goal).cast("double")
    proj = km(F.col("metres")) * F.lit(float(year_days)) / F.lit(float(elapsed))
    return totals.select(
        *keys,
        g.alias("goal_km"),
        proj.alias("projection"),
        (proj >= g).alias("on_track"),
        (g - proj).alias("shortfall_km"),
    )
