"""Outings recorded more than once: recordings of one athlete that overlap in time.

Overlaps chain: a recording belongs to an outing if it starts before any earlier
one of the athlete has ended. Recordings are ordered within a day only; what a
day needs to know of the days before it is one value, carried over a small table
of one row per athlete and day. So no athlete's whole history meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import utc_date
from paceline.schema import ACTIVITY_COLUMNS

_DAY = ["athlete_id", "day"]
# Longer than the span of all timestamps, so cutting durations to it changes no overlap.
_LONGEST = 10**12


def _before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """athlete_id, day, `name`: the largest `value` of the athlete's earlier days."""
    earlier = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*_DAY).agg(value.alias(name)).withColumn(name, F.max(name).over(earlier))


def repeated_outings(runs: DataFrame) -> DataFrame:
    """athlete_id, outing_start, recordings, total_distance, extra_distance for outings of two or more recordings.

    Rows equal in every column count once; rows without a start or a positive
    duration are left out. A recording that starts as another ends doesn't
    overlap it. extra_distance is the total less the longest recording.
    """
    lasting = runs.where(F.col("start_date").isNotNull() & (F.col("elapsed_time") > 0)).select(*ACTIVITY_COLUMNS).distinct()
    seconds = F.least(F.col("elapsed_time"), F.lit(_LONGEST)).cast("decimal(22,9)")
    start = (F.unix_micros("start_date").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    rows = lasting.select("athlete_id", "start_date", utc_date("start_date").alias("day"), start.alias("start"), (start + seconds).alias("end"), "distance")

    within = Window.partitionBy(*_DAY).orderBy("start")
    ended = F.greatest("ended_before", F.max("end").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(_before(rows, F.max("end"), "ended_before"), _DAY).withColumn("ended", ended)
    opens = F.when(F.col("ended").isNull() | (F.col("start") >= F.col("ended")), F.col("start_date"))
    rows = rows.withColumn("opened", F.max(opens).over(within.rowsBetween(Window.unboundedPreceding, 0)))

    # an outing's parts of one day, then the outing
    distance = F.col("distance")
    parts = rows.groupBy(*_DAY, "opened").agg(F.count("*").alias("n"), F.sum(distance).alias("total"), F.max(distance).alias("longest"))
    parts = parts.join(_before(parts, F.max("opened"), "opened_before"), _DAY)
    outings = parts.groupBy("athlete_id", F.coalesce("opened", "opened_before").alias("outing_start")).agg(
        F.sum("n").alias("recordings"), F.sum("total").alias("total_distance"), F.max("longest").alias("_longest")
    )
    # one digit fewer keeps all nine decimals in the difference
    extra = F.col("total_distance").cast("decimal(37,9)") - F.col("_longest").cast("decimal(37,9)")
    return outings.where("recordings > 1").withColumn("extra_distance", extra).drop("_longest")
