-- running km per athlete through each local year, own zone
with prof as (
  select athlete_id,
         case when time_zone in (select name from pg_timezone_names()) then time_zone else 'US/Pacific' end as zone,
         coalesce(cast(goal_km as double), 2000) as goal_km
  from athletes),
ids as (
  select athlete_id from athletes union select athlete_id from activities),
everyone as (
  select ids.athlete_id, coalesce(prof.goal_km, 2000) as goal_km from ids left join prof using (athlete_id)),
local as (
  select a.athlete_id, cast(timezone(coalesce(p.zone, 'US/Pacific'), a.start_date) as date) as day, a.distance
  from activities a left join prof p using (athlete_id)
  where a.activity_type = 'Run' and a.start_date is not null),
half as (
  select athlete_id, sum(distance) as m from local
  where day >= date '2025-01-01' and day < date '2025-07-01' group by 1),
hist as (
  select athlete_id, year(day) as year, dayofyear(day) as day_of_year, sum(distance) as m from local
  where day >= date '2020-01-01' and day < date '2025-07-01' group by 1, 2, 3),
tot as (
  select e.athlete_id, e.goal_km, cast(h.m * 0.001 as double) as t from everyone e left join half h using (athlete_id))
select athlete_id, cast(year as bigint) as year, cast(day_of_year as bigint) as day_of_year,
       cast(sum(m) over (partition by athlete_id, year order by day_of_year rows between unbounded preceding and current row) * 0.001 as double) as cumulative_distance
from hist
