-- per athlete and year: run km by US/Pacific calendar against run km by UTC calendar
with r as (
  select athlete_id, distance,
         year(timezone('US/Pacific', start_date)) as ly, year(timezone('UTC', start_date)) as uy
  from activities where activity_type = 'Run' and start_date is not null),
s as (
  select athlete_id, ly as year, distance as l, null::decimal(38,9) as u from r
  union all select athlete_id, uy, null, distance from r)
select athlete_id, cast(year as bigint) as year,
       coalesce(cast(sum(l) * 0.001 as double), 0) as local_km,
       coalesce(cast(sum(u) * 0.001 as double), 0) as utc_km,
       coalesce(cast(sum(l) * 0.001 as double), 0) - coalesce(cast(sum(u) * 0.001 as double), 0) as diff_km
from s group by 1, 2
