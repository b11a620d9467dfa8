-- km per US/Pacific calendar day over [2020-01-01, 2025-07-01)
with d as (
  select cast(timezone('US/Pacific', start_date) as date) as day, distance
  from activities where activity_type = 'Run' and start_date is not null)
select cast(year(day) as bigint) as year, cast(dayofyear(day) as bigint) as day_of_year,
       cast(sum(distance) * 0.001 as double) as total_distance
from d where day >= date '2020-01-01' and day < date '2025-07-01'
group by 1, 2
