"""Results do not depend on the session time zone."""

import pytest

from paceline.plans import  rows


def test_calendar_fields_ignore_session_zone(spark, sf001):
    cols = ["id", "local_date", "utc_date", "local_week", "utc_sunday_week", "local_day_of_year", "utc_day_of_year"]
    utc = sorted(map(tuple, rows.calendar_fields(spark, sf001).select(*cols).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        other = sorted(map(tuple, rows.calendar_fields(spark, sf001).select(*cols).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
