"""What the sync runs cover: dates still to fetch, and activities gone from the feed.

A run's window begins and ends at midnight UTC, so it covers whole UTC dates.
Runs are spread over the dates they cover and reduced to one row per athlete and
date before anything else. An athlete has no more rows than there are dates,
however many runs they have.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import utc_date
from paceline.operators.profiles import all_athlete_ids


def covered_dates(runs: DataFrame, first: Column, last: Column) -> DataFrame:
    """athlete_id, day, run_id: the newest run covering each of an athlete's dates from `first` to `last`.

    `runs` has run_id, athlete_id, window_start and window_end; an empty window covers nothing.
    """
    lo = F.greatest(utc_date("window_start"), first)
    hi = F.least(F.date_sub(utc_date("window_end"), 1), last)
    spans = runs.groupBy("athlete_id", lo.alias("_lo"), hi.alias("_hi")).agg(F.max("run_id").alias("run_id"))
    days = spans.where("_lo <= _hi").select("athlete_id", F.explode(F.sequence("_lo", "_hi")).alias("day"), "run_id")
    return days.groupBy("athlete_id", "day").agg(F.max("run_id").alias("run_id"))


def uncovered_ranges(applied: DataFrame, athletes: DataFrame, period: tuple[date, date]) -> DataFrame:
    """athlete_id, start_arg, end_arg: each unbroken range of dates in `period` that no applied run covers.

    The end is exclusive, as in a sync's arguments. The dates around the period
    count as covered, so a range is what lies between two covered dates.
    """
    before, after = period[0] - timedelta(days=1), period[1]
    owners = athletes.select("athlete_id")
    edges = owners.select("athlete_id", F.explode(F.array(F.lit(before), F.lit(after))).alias("day"))
    days = covered_dates(applied.join(owners, "athlete_id", "left_semi"), F.lit(period[0]), F.lit(after - timedelta(days=1)))
    previous = F.lag("day").over(Window.partitionBy("athlete_id").orderBy("day"))
    ranges = edges.unionByName(days.drop("run_id")).select("athlete_id", F.date_add(previous, 1).alias("start_arg"), F.col("day").alias("end_arg"))
    return ranges.where("start_arg < end_arg")


def fitting_windows(activities: DataFrame, athletes: DataFrame, period: tuple[date, date], capacity: int) -> DataFrame:
    """athlete_id, start_arg, end_arg, records, fits: the fewest windows that each hold at most `capacity` records.

    The windows of each athlete cover the UTC dates of `period` without a gap,
    each as long as it can be; the end is exclusive. A date with more records
    than that is a window by itself and doesn't fit. An activity stored in
    several rows is one record, as the feed returns it once a date; rows with
    a null id can't be told apart and count each. Athletes without records
    get a single window.

    Windows are cut from the counts of an athlete's dates, so their number of
    activities doesn't matter to the one row that holds them.
    """
    in_period = activities.select("athlete_id", "id", utc_date("start_date").alias("day")).where(
        (F.col("day") >= F.lit(period[0])) & (F.col("day") < F.lit(period[1]))
    )
    records = in_period.where("id is not null").distinct().unionByName(in_period.where("id is null"))
    per_day = records.groupBy("athlete_id", "day").agg(F.count("*").alias("n"))
    days = per_day.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("days"))

    def window(start: Column, end: Column, records: Column) -> Column:
        return F.struct(start.alias("start_arg"), end.alias("end_arg"), records.alias("records"))

    def state(start: Column, records: Column, done: Column) -> Column:
        return F.struct(start.alias("start"), records.alias("records"), done.alias("done"))

    def add(state_: Column, item: Column) -> Column:
        start, records, done, day, n = state_["start"], state_["records"], state_["done"], item["day"], item["n"]
        closed = F.when(start < day, F.concat(done, F.array(window(start, day, records)))).otherwise(done)
        after = F.date_add(day, 1)
        return (
            F.when(n > capacity, state(after, none, F.concat(closed, F.array(window(day, after, n)))))
            .when(records + n > capacity, state(day, n, closed))
            .otherwise(state(start, records + n, done))
        )

    first, end, none = F.lit(period[0]), F.lit(period[1]), F.lit(0).cast("bigint")
    empty = F.array().cast("array<struct<start_arg: date, end_arg: date, records: bigint>>")

    def finish(state_: Column) -> Column:
        last = F.array(window(state_["start"], end, state_["records"]))
        return F.when(state_["start"] < end, F.concat(state_["done"], last)).otherwise(state_["done"])

    everyone = all_athlete_ids(activities, athletes).join(days, "athlete_id", "left")
    no_days = F.array().cast("array<struct<day: date, n: bigint>>")
    windows = F.aggregate(F.coalesce("days", no_days), state(first, none, empty), add, finish)
    return everyone.select("athlete_id", F.inline(windows)).withColumn("fits", F.col("records") <= capacity)


def gone_upstream(activities: DataFrame, runs: DataFrame, records: DataFrame) -> DataFrame:
    """Activities that the newest run covering their start no longer returned, with that run's run_id.

    `runs` are the sound runs with their windows; `records` has the run_id and id of everything they returned.
    """
    dated = activities.where(F.col("id").isNotNull() & F.col("start_date").isNotNull()).withColumn("day", utc_date("start_date"))
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    newest = covered_dates(runs, F.lit(first).cast("date"), F.lit(last).cast("date"))
    return dated.join(newest, ["athlete_id", "day"]).join(records.select("run_id", "id"), ["run_id", "id"], "left_anti").drop("day")
