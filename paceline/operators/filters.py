"""Row filters shared by every report.

Date filters compare the raw `start_date` with constant instants wherever the
semantics allow it, so that the Parquet scan receives them as pushed filters
and skips row groups. A local-calendar filter cannot be written as one
constant bound when zones differ per row; it adds a coarse constant bound two
days wider than any zone offset and then applies the exact local-date test.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.calendar import local_date, utc_instant
from paceline.settings import RUN_TYPE

# More than the largest offset of any zone from UTC (14 hours).
_ZONE_SLACK = timedelta(days=2)


def of_type(df: DataFrame, activity_type: str = RUN_TYPE) -> DataFrame:
    """Rows whose activity_type equals `activity_type` exactly (case, spaces, Unicode)."""
    return df.where(F.col("activity_type") == F.lit(activity_type))


def utc_on_or_after(df: DataFrame, lo: date) -> DataFrame:
    """Rows starting at or after midnight UTC of `lo`; no upper bound."""
    return df.where(F.col("start_date") >= utc_instant(lo))


def near_dates(df: DataFrame, lo: date, hi: date) -> DataFrame:
    """Rows whose start may have a date in [lo, hi) in some zone."""
    return df.where(
        (F.col("start_date") >= utc_instant(lo - _ZONE_SLACK)) & (F.col("start_date") < utc_instant(hi + _ZONE_SLACK))
    )


def local_date_between(df: DataFrame, lo: date, hi: date, zone: Column | str) -> DataFrame:
    """Rows whose start, as wall-clock time in `zone`, has a date in [lo, hi).

    Null start dates are dropped. `zone` is a zone name or a per-row column.
    """
    d = local_date("start_date", zone)
    return near_dates(df, lo, hi).where((d >= F.lit(lo)) & (d < F.lit(hi)))


def year_start(as_of: date) -> date:
    return date(as_of.year, 1, 1)
