"""Row-level jobs: the report filters, calendar fields and number texts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.calendar import (
    day_of_year,
    days_in_year,
    local_date,
    monday_week,
    sunday_week,
    utc_date,
    year_of,
)
from paceline.functions.numbers import even_text, exact_ratio, up_text
from paceline.operators.filters import local_date_between, of_type, utc_on_or_after, year_start
from paceline.plans.common import activities, runs
from paceline.schema import ACTIVITY_COLUMNS
from paceline.settings import AS_OF, DASHBOARD_ZONE, HALF_YEAR, RUN_TYPE

_SLIM = ["id", "start_date", "distance", "activity_type", "athlete_id"]


def filter_activity_type(spark: SparkSession, data_dir: str, activity_type: str = RUN_TYPE) -> DataFrame:
    """Activity rows of one type by exact, case-sensitive equality."""
    return of_type(activities(spark, data_dir), activity_type).select(*ACTIVITY_COLUMNS)


def filter_local_range(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = HALF_YEAR, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Run rows whose local date in `zone` lies in the half-open `period`."""
    return local_date_between(runs(spark, data_dir), period[0], period[1], zone).select(*_SLIM)


def filter_year_to_date(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run rows from 1 January of the as-of year (UTC) onward, no upper bound."""
    return utc_on_or_after(runs(spark, data_dir), year_start(as_of)).select(*_SLIM)


def calendar_fields(spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE) -> DataFrame:
    """Every calendar field the reports use, in the local zone and in UTC."""
    rows = activities(spark, data_dir).where(F.col("start_date").isNotNull())
    ld = local_date("start_date", zone)
    ud = utc_date("start_date")
    return rows.select("id", "start_date", ld.alias("local_date"), ud.alias("utc_date")).select(
        "id",
        "start_date",
        "local_date",
        "utc_date",
        monday_week("local_date").alias("local_week"),
        sunday_week("utc_date").alias("utc_sunday_week"),
        year_of("local_date").alias("local_year"),
        day_of_year("local_date").alias("local_day_of_year"),
        year_of("utc_date").alias("utc_year"),
        day_of_year("utc_date").alias("utc_day_of_year"),
        days_in_year(F.year("utc_date")).alias("utc_days_in_year"),
    )


def number_formatting(spark: SparkSession, data_dir: str, activity_type: str = RUN_TYPE) -> DataFrame:
    """Per athlete: total run metres and its km text, half-even and half-up."""
    total = activities(spark, data_dir).groupBy("athlete_id").agg(
        F.sum(F.when(F.col("activity_type") == F.lit(activity_type), F.col("distance"))).alias("total_m")
    )
    kms = exact_ratio(F.col("total_m"), 1, 1000)
    return total.select(
        "athlete_id",
        F.col("total_m").cast("decimal(38,9)"),
        even_text(kms).alias("even_text"),
        up_text(kms).alias("up_text"),
    )
