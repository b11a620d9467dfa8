-- daily and running km per UTC year from 2020-01-01, no upper bound
with d as (
  select cast(timezone('UTC', start_date) as date) as day, distance from activities
  where activity_type = 'Run' and start_date >= timestamptz '2020-01-01 00:00:00+00'),
daily as (select year(day) as year, dayofyear(day) as day_of_year, sum(distance) as m from d group by 1, 2)
select cast(year as bigint) as year, cast(day_of_year as bigint) as day_of_year,
       cast(m * 0.001 as double) as total_distance,
       cast(sum(m) over (partition by year order by day_of_year rows between unbounded preceding and current row) * 0.001 as double) as cumulative_distance
from daily
