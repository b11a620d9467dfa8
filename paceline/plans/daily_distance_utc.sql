-- km per UTC day from 2020-01-01, no upper bound
with d as (
  select cast(timezone('UTC', start_date) as date) as day, distance from activities
  where activity_type = 'Run' and start_date >= timestamptz '2020-01-01 00:00:00+00')
select cast(year(day) as bigint) as year, cast(dayofyear(day) as bigint) as day_of_year,
       cast(sum(distance) * 0.001 as double) as total_distance
from d group by 1, 2
