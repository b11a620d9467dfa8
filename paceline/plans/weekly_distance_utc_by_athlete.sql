-- km per athlete and Sunday-starting UTC week from 2025-01-01, no upper bound
with d as (
  select athlete_id, cast(timezone('UTC', start_date) as date) as day, distance from activities
  where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00')
select athlete_id, cast(day - cast(dayofweek(day) as integer) as date) as week,
       cast(sum(distance) * 0.001 as double) as total_distance
from d group by 1, 2 order by 1, 2
