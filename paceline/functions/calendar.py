"""Calendar column expressions.

Instants are `timestamp` columns. Local calendars are derived without the
session time zone: the instant is first turned into its UTC wall-clock time
(`timestamp_ntz`), and that is converted to the target zone's wall-clock time
with the zone's daylight-saving rules. The zone may be a literal or a column.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(z: Column | str) -> Column:
    return F.lit(z) if isinstance(z, str) else z


def utc_wall_time(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant, as `timestamp_ntz`."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def local_wall_time(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an instant in `zone`, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), _zone(zone), utc_wall_time(ts))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    return local_wall_time(ts, zone).cast("date")


def utc_date(ts: Column | str) -> Column:
    return utc_wall_time(ts).cast("date")


def monday_week(d: Column | str) -> Column:
    """The Monday on or before date `d`."""
    return F.trunc(_col(d), "week")


def sunday_week(d: Column | str) -> Column:
    """The Sunday on or before date `d`."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("bigint")


def day_of_year(d: Column | str) -> Column:
    """1-based day of year; 31 December of a leap year is 366."""
    return F.dayofyear(_col(d)).cast("bigint")


def days_in_year(year: Column) -> Column:
    return (F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))).cast("bigint")


def utc_instant(d: date) -> Column:
    """Midnight UTC at the start of `d`, as a constant instant.

    A constant bound on the raw column is what the Parquet scan can push down.
    """
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc))


def elapsed_days(as_of: date) -> int:
    """Days from 1 January of `as_of`'s year to `as_of` (0 on 1 January)."""
    return (as_of - date(as_of.year, 1, 1)).days


def day_number(as_of: date) -> int:
    """Day of the year of `as_of`, 1 on 1 January."""
    return elapsed_days(as_of) + 1


def remaining_days(as_of: date) -> int:
    """Days from `as_of` to 31 December, plus one: today counts as remaining."""
    return (date(as_of.year, 12, 31) - as_of).days + 1
