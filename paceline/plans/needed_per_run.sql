-- km needed per run at 7, 6, 5 and 4 runs a week, dashboard convention
with t as (
  select cast(sum(distance) * 0.001 as double) as t from activities
  where activity_type = 'Run' and start_date is not null
    and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
    and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01')
select cast(n as integer) as runs_per_week, (2000 - t) * 7 / (183 * n) as needed_km
from t, (values (7), (6), (5), (4)) v(n)
