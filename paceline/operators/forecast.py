"""Year-end distance forecast learned from past athlete-years.

For every athlete and year, `to_day` is the km run up to a cut-off day of the
year and `total` the whole year's km. Past years teach how `to_day` grows into
`total`. Only complete athlete-years count: a year in which an athlete joined
partway would make growth look larger than it is.

The common ratio is the median of total / to_day, weighted by `to_day`. It is the
one ratio with the smallest mean absolute error on the years it is learned
from, and a few mistyped distances hardly move it. An athlete's own median ratio
is shrunk towards it with the weight of `prior_years` pseudo-years:

    ratio_a = (k_a * own_a + prior_years * common) / (k_a + prior_years)

`choose_prior` scores candidates for that weight, "common ratio only" included,
on the last complete year before the target. `forecast_error` scores the whole
procedure on a held-out year.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.rollups import daily_metres, km

Keys = Sequence[str]

# Candidate shrinkage strengths in pseudo-years; infinity means the common ratio only.
PRIOR_CHOICES = (1.0, 4.0, 16.0, 64.0, math.inf)

# An athlete's first year is complete if their first run was by this day of it.
_JOINED_BY = 31


def year_progress(runs: DataFrame, zone: Column | str, cutoff_day: int, keys: Keys = ()) -> DataFrame:
    """keys, year, to_day, total, complete: km up to `cutoff_day` and over the year, and whether it began with the athlete active."""
    daily = daily_metres(runs, zone, keys)
    years = daily.groupBy(*keys, "year").agg(
        F.coalesce(km(F.sum(F.when(F.col("day_of_year") <= cutoff_day, F.col("metres")))), F.lit(0.0)).alias("to_day"),
        F.coalesce(km(F.sum("metres")), F.lit(0.0)).alias("total"),
        F.min("day_of_year").alias("_first_day"),
    )
    joined = F.min("year").over(Window.partitionBy(*keys))
    return years.withColumn("complete", (F.col("year") > joined) | (F.col("_first_day") <= _JOINED_BY)).drop("_first_day")


def _training(progress: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Complete athlete-years of `years` (both included) with some distance before the cut-off, and their `ratio`."""
    rows = progress.where(F.col("complete") & F.col("year").between(*years) & (F.col("to_day") > 0))
    return rows.withColumn("ratio", F.col("total") / F.col("to_day"))


def common_ratio(training: DataFrame) -> float | None:
    """The median growth ratio, each year weighted by its metres before the cut-off; None without any year.

    Ratios are taken in thousandths up to 100, so the median's table of values stays small.
    """
    steps = F.round(F.least("ratio", F.lit(100.0)), 3)
    return training.agg(F.percentile(steps, 0.5, (F.col("to_day") * 1000).cast("bigint"))).first()[0]


def _own_ratios(training: DataFrame, keys: Keys) -> DataFrame:
    """keys, _own, history_years: each athlete's median over their few years."""
    return training.groupBy(*keys).agg(F.median("ratio").alias("_own"), F.count(F.lit(1)).alias("history_years"))


def _shrunk(common: float | None, prior_years: float) -> Column:
    overall = F.lit(common).cast("double")
    if math.isinf(prior_years):
        return overall
    years = F.col("history_years")
    return F.coalesce((years * F.col("_own") + prior_years * overall) / (years + prior_years), overall)


def choose_prior(progress: DataFrame, first_year: int, valid_year: int, keys: Keys, choices: Sequence[float] = PRIOR_CHOICES) -> float:
    """The shrinkage strength with the smallest mean absolute error on `valid_year`.

    Ratios are learned from [first_year, valid_year - 1]; one aggregation
    scores every candidate. Without training or validation data, the common
    ratio alone is used.
    """
    training = _training(progress, (first_year, valid_year - 1))
    common = common_ratio(training)
    valid = progress.where((F.col("year") == valid_year) & (F.col("to_day") > 0)).join(_own_ratios(training, keys), list(keys), "left")
    errors = [F.avg(F.abs(F.col("to_day") * _shrunk(common, m) - F.col("total"))) for m in choices]
    scored = [(error, m) for error, m in zip(valid.agg(*errors).first(), choices, strict=True) if error is not None]
    return min(scored)[1] if scored else math.inf


def forecast(
    progress: DataFrame, everyone: DataFrame, train_years: tuple[int, int], target_year: int, keys: Keys, prior_years: float = math.inf
) -> DataFrame:
    """keys, ytd_km, growth_ratio, forecast_km, history_years for every key of `everyone`."""
    training = _training(progress, train_years)
    ratio = _shrunk(common_ratio(training), prior_years)
    current = progress.where(F.col("year") == target_year).select(*keys, F.col("to_day").alias("ytd_km"))
    joined = everyone.select(*keys).join(current, list(keys), "left").join(_own_ratios(training, keys), list(keys), "left")
    ytd = F.coalesce(F.col("ytd_km"), F.lit(0.0))
    return joined.select(
        *keys,
        ytd.alias("ytd_km"),
        ratio.alias("growth_ratio"),
        (ytd * ratio).alias("forecast_km"),
        F.coalesce(F.col("history_years"), F.lit(0)).cast("bigint").alias("history_years"),
    )


def forecast_error(
    progress: DataFrame, train_years: tuple[int, int], test_year: int, keys: Keys, naive_ratio: float,
    prior_years: float | None = None,
) -> DataFrame:
    """One row: mean absolute error of the model and of a fixed-ratio baseline on `test_year`.

    Without `prior_years` the strength is chosen as in production, but only
    from the training years (validated on the last of them).
    """
    if prior_years is None:
        prior_years = choose_prior(progress, train_years[0], train_years[1], keys)
    test = progress.where((F.col("year") == test_year) & (F.col("to_day") > 0))
    everyone = test.select(*keys)
    pred = forecast(progress, everyone, train_years, test_year, keys, prior_years)
    scored = pred.join(test.select(*keys, "total"), list(keys))
    return scored.agg(
        F.avg(F.abs(F.col("forecast_km") - F.col("total"))).alias("model_mae"),
        F.avg(F.abs(F.col("ytd_km") * F.lit(naive_ratio) - F.col("total"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("athlete_years"),
    )
