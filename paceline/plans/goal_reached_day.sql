-- per athlete and local year (own zone): year km and the first day the running total reached the goal
with prof as (
  select athlete_id,
         case when time_zone in (select name from pg_timezone_names()) then time_zone else 'US/Pacific' end as zone,
         coalesce(cast(goal_km as double), 2000) as goal_km
  from athletes),
local as (
  select a.athlete_id, coalesce(p.goal_km, 2000) as goal_km,
         cast(timezone(coalesce(p.zone, 'US/Pacific'), a.start_date) as date) as day, a.distance
  from activities a left join prof p using (athlete_id)
  where a.activity_type = 'Run' and a.start_date is not null),
daily as (
  select athlete_id, goal_km, year(day) as year, dayofyear(day) as doy, sum(distance) as m from local
  where day >= date '2020-01-01' and day < date '2025-07-01' group by 1, 2, 3, 4),
run as (
  select *, sum(m) over (partition by athlete_id, year order by doy rows between unbounded preceding and current row) as cum
  from daily)
select athlete_id, cast(year as bigint) as year, cast(sum(m) * 0.001 as double) as year_km,
       cast(min(doy) filter (where cum >= goal_km * 1000) as bigint) as goal_day
from run group by athlete_id, year
