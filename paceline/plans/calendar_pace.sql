-- UTC calendar pace at 2025-07-01 (181 days elapsed, 184 remaining) against 2000 km
with t as (
  select cast(sum(distance) * 0.001 as double) as t from activities
  where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00')
select t as total_distance, cast(181 as bigint) as day_of_year, cast(184 as bigint) as days_remaining,
       t / 181 as daily_average, t / 181 * 184 + t as end_of_year_pace,
       (2000 - t) / 184 as daily_needed_km, (2000 - t) / 184 * 7 as weekly_needed_km,
       184 / 7.0 as weeks_remaining, (2000 - t) / 184 * 30.5 as monthly_needed_km,
       184 / 30.5 as months_remaining
from t
