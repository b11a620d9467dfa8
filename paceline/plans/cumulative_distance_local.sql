-- running km through each US/Pacific year over [2020-01-01, 2025-07-01)
with d as (
  select cast(timezone('US/Pacific', start_date) as date) as day, distance
  from activities where activity_type = 'Run' and start_date is not null),
daily as (
  select year(day) as year, dayofyear(day) as day_of_year, sum(distance) as m
  from d where day >= date '2020-01-01' and day < date '2025-07-01' group by 1, 2)
select cast(year as bigint) as year, cast(day_of_year as bigint) as day_of_year,
       cast(sum(m) over (partition by year order by day_of_year rows between unbounded preceding and current row) * 0.001 as double) as cumulative_distance
from daily
