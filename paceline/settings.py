"""Fixed report settings.

These are the values the dashboard and the ad-hoc status queries use. Every
operator takes them as arguments; these are only the defaults.
"""

from datetime import date

# Activity type every report counts, matched exactly.
RUN_TYPE = "Run"

# Zone of the dashboard's local calendar, and the fallback for athletes whose
# own zone is missing or unusable.
DASHBOARD_ZONE = "US/Pacific"

# Dashboard date ranges, half-open local dates: the reported half-year and the
# history behind the cumulative chart.
HALF_YEAR = (date(2025, 1, 1), date(2025, 7, 1))
HISTORY = (date(2020, 1, 1), date(2025, 7, 1))

# Start of the ad-hoc queries' open-ended UTC history.
UTC_HISTORY_START = date(2020, 1, 1)

# The "today" both report families are evaluated at.
AS_OF = date(2025, 7, 1)

# Yearly goal in km, used when an athlete has none.
GOAL_KM = 2000

# Dashboard pace constants: the day of the year of AS_OF, its fixed year length,
# days per month and the runs-per-week plans it reports.
FROZEN_DAYS_ELAPSED = 182
DASHBOARD_YEAR_DAYS = 365
DAYS_PER_MONTH = 30.5
RUNS_PER_WEEK = (7, 6, 5, 4)

# Sync defaults: the window starts this many days before the run's UTC date
# and ends at midnight after it; a feed may use at most this many pages.
LOOKBACK_DAYS = 3
MAX_PAGES = 100
PAGE_SIZE = 100
