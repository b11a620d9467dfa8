-- per athlete and local year (own zone): run km up to day 181, against the same athlete's 2025
with prof as (
  select athlete_id,
         case when time_zone in (select name from pg_timezone_names()) then time_zone else 'US/Pacific' end as zone
  from athletes),
local as (
  select a.athlete_id, cast(timezone(coalesce(p.zone, 'US/Pacific'), a.start_date) as date) as day, a.distance
  from activities a left join prof p using (athlete_id)
  where a.activity_type = 'Run' and a.start_date is not null),
y as (
  select athlete_id, year(day) as year, sum(distance) as m from local
  where day >= date '2020-01-01' and day < date '2025-07-01' and dayofyear(day) <= 181 group by 1, 2)
select athlete_id, cast(year as bigint) as year, cast(m * 0.001 as double) as km_to_day,
       cast((m - max(m) filter (where year = 2025) over (partition by athlete_id)) * 0.001 as double) as vs_latest_km
from y
