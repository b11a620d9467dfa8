"""Every zone name treated as usable converts in Spark; near misses are rejected."""

from pyspark.sql import functions as F

from paceline.functions.calendar import local_date
from paceline.functions.zones import iana_zone_names, is_valid_zone


def test_every_usable_zone_converts(spark):
    names = spark.createDataFrame([(n,) for n in iana_zone_names()], "zone string")
    usable = names.where(is_valid_zone(F.col("zone")))
    stamp = F.lit("2025-03-09T12:00:00Z").cast("timestamp")
    rows = usable.select("zone", local_date(stamp, F.col("zone")).alias("d")).collect()
    assert len(rows) > 0.95 * len(iana_zone_names())
    assert all(r["d"] is not None for r in rows)
    assert {"EST", "GMT+0", "US/Pacific", "Asia/Tokyo"} <= {r["zone"] for r in rows}


def test_near_misses_are_not_zones(spark):
    values = ["US/Pacific", "us/pacific", " Europe/Berlin", "", "Pacific", "GMT+25", "Mars/Olympus_Mons", None, "UTC"]
    df = spark.createDataFrame([(v,) for v in values], "zone string")
    got = dict((r["zone"], r["ok"]) for r in df.select("zone", is_valid_zone(F.col("zone")).alias("ok")).collect())
    assert got == {"US/Pacific": True, "us/pacific": False, " Europe/Berlin": False, "": False, "Pacific": False,
                   "GMT+25": False, "Mars/Olympus_Mons": False, None: False, "UTC": True}
