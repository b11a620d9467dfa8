"""Time-zone names usable for local calendars.

A stored zone is usable only when it is exactly the name of a zone in the
IANA time-zone database: case, spaces and offsets such as 'GMT+25' are not
repaired. The name list comes from the tz database installed with Python
(a few hundred names), so the check is an `IN` over literals evaluated inside
the scan, with no join.

The conversion itself runs in the JVM, whose tz database can lack a name
Python lists (an old alias, say). A name is therefore also required to
resolve in the JVM, checked per row by parsing it as a zone id, which yields
null instead of failing; a name the JVM lacks falls back like an invalid one
rather than failing the job. The fixed-offset names below resolve through
Spark's offset handling instead of the zone-id parser.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.settings import DASHBOARD_ZONE

# Names the tz database lists that are not zones of their own.
_NOT_ZONES = {"Factory", "localtime", "posixrules"}
# tz-database names Spark resolves as fixed offsets rather than as zone ids.
_FIXED_OFFSET_NAMES = ("EST", "MST", "HST", "GMT+0", "GMT-0")


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    names = zoneinfo.available_timezones() - _NOT_ZONES
    return tuple(sorted(n for n in names if not n.startswith(("posix/", "right/"))))


def jvm_resolves(zone: Column) -> Column:
    """True when the JVM's zone-id parser knows `zone` (null-safe, never throws)."""
    parsed = F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00 "), zone), F.lit("yyyy-MM-dd HH:mm VV"))
    return parsed.isNotNull() | zone.isin(*_FIXED_OFFSET_NAMES)


def is_valid_zone(zone: Column) -> Column:
    """True when `zone` is exactly an IANA zone name the JVM can use; false for null, '' and anything else."""
    return F.coalesce(zone.isin(*iana_zone_names()) & jvm_resolves(zone), F.lit(False))


def usable_zone(zone: Column, fallback: str = DASHBOARD_ZONE) -> Column:
    """`zone` when it is a valid IANA name, else `fallback`."""
    return F.when(is_valid_zone(zone), zone).otherwise(F.lit(fallback))
