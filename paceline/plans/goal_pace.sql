-- dashboard pace against 2000 km with 182 days elapsed of 365
with t as (
  select cast(sum(distance) * 0.001 as double) as t from activities
  where activity_type = 'Run' and start_date is not null
    and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
    and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01')
select t as total_km, t * 365 / 182 as projection, (2000 - t) / 183 as daily_needed,
       (2000 - t) / 183 * 7 as weekly_needed, (2000 - t) / 183 * 30.5 as monthly_needed,
       183 / 7.0 as weeks_left, 183 / 30.5 as months_left
from t
