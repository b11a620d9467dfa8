"""What each run changed in the yearly totals.

A merge overwrites rows without a trace. The trace is rebuilt from the versions
of each id: the rows that the table began with, then one version per applied run
that holds the id. A version adds its distance when its run is applied and takes
it back when the next run with that id is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.calendar import year_of
from paceline.operators.filters import local_date_between
from paceline.operators.rollups import calendar_day

_METRES = "decimal(38,9)"
_OWNER = ["athlete_id", "year"]


def _times(metres: Column, copies: Column) -> Column:
    """metres * copies with all nine decimals; rows with a single copy, nearly all, keep the full range."""
    product = metres.cast("decimal(27,9)") * copies.cast("decimal(10,0)")
    return F.when(copies == 1, metres).otherwise(product.cast(_METRES))


def distance_changes(
    table: DataFrame, batches: DataFrame, activity_type: str, zone: str, period: tuple[date, date], run_col: str = "run_id"
) -> DataFrame:
    """run, athlete_id, year, new_distance, edited_distance, total_distance of every change.

    `batches` holds the rows of the applied runs only. Rows of `activity_type`
    with a distance count on their date in `zone`, if that lies in `period`.
    Rows with a null id are never matched: those of the table count in the
    totals, those of batches are skipped. An id has one row per run here, so
    no window holds more rows than there are runs (and athlete-years, for an
    id with many copies).
    """
    day = calendar_day(zone)
    counts = (F.col("activity_type") == activity_type) & (day >= F.lit(period[0])) & (day < F.lit(period[1]))
    year = F.when(counts & F.col("distance").isNotNull(), year_of(day)).alias("year")
    counted = F.sum(F.when(F.col("year").isNotNull(), F.col("distance"))).alias("metres")

    staged = batches.where("id is not null")
    begun = table.join(staged.select("id").distinct(), "id", "left_semi").withColumn(run_col, F.lit(None).cast("bigint"))
    columns = ["id", F.col(run_col).alias("run"), "athlete_id", "distance", year]
    rows = begun.select(*columns).unionByName(staged.select(*columns))
    versions = rows.groupBy("id", "run", *_OWNER).agg(F.count("*").alias("n"), counted)

    # An id keeps the number of copies that it began with, in the table or in its first run.
    of_id = Window.partitionBy("id")
    versions = versions.withColumns({"known": F.max(F.col("run").isNull()).over(of_id), "first": F.min("run").over(of_id)})
    inserts = ~F.col("known") & (F.col("run") == F.col("first"))
    versions = versions.withColumn("inserts", F.coalesce(inserts, F.lit(False)))
    begins = F.col("run").isNull() | F.col("inserts")
    later = Window.partitionBy("id").orderBy(F.col("run").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumns({"copies": F.sum(F.when(begins, F.col("n"))).over(of_id), "next": F.min("run").over(later)})
    metres = F.when(begins, F.col("metres")).otherwise(_times(F.col("metres"), F.col("copies")))

    versions = versions.where("metres is not null").withColumn("metres", metres)
    none = F.lit(None).cast(_METRES)
    new, edited = F.when(F.col("inserts"), F.col("metres")), F.when(~F.col("inserts"), F.col("metres"))
    events = F.array(
        F.struct(F.col("run").alias("run"), new.alias("new"), edited.alias("edited"), F.col("metres").alias("change")),
        F.struct(F.col("next").alias("run"), none.alias("new"), (-F.col("metres")).alias("edited"), (-F.col("metres")).alias("change")),
    )
    zero = F.lit(0).cast(_METRES)
    changes = versions.select(*_OWNER, F.inline(events)).where("run is not null").groupBy("run", *_OWNER).agg(
        F.coalesce(F.sum("new"), zero).alias("new_distance"),
        F.coalesce(F.sum("edited"), zero).alias("edited_distance"),
        F.sum("change").alias("change"),
    )

    # Totals before all runs come first in each athlete's year; one row per changing run follows.
    counting = local_date_between(table.where(F.col("activity_type") == activity_type), *period, zone)
    before = counting.where("distance is not null").groupBy("athlete_id", year_of(day).alias("year")).agg(F.sum("distance").alias("change"))
    so_far = Window.partitionBy(*_OWNER).orderBy(F.col("run").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = changes.unionByName(before, allowMissingColumns=True).withColumn("total_distance", F.sum("change").over(so_far))
    lines = lines.where("run is not null and (new_distance != 0 or edited_distance != 0)")
    return lines.select(F.col("run").alias(run_col), *_OWNER, "new_distance", "edited_distance", "total_distance")
