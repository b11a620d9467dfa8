-- per athlete and local year (own zone): totals, longest run, best Monday week and longest streak of days with runs
with prof as (
  select athlete_id, case when time_zone in (select name from pg_timezone_names()) then time_zone else 'US/Pacific' end as zone
  from athletes),
dated as (
  select a.*, cast(timezone(coalesce(p.zone, 'US/Pacific'), a.start_date) as date) as day
  from activities a left join prof p using (athlete_id)
  where a.activity_type = 'Run' and a.start_date is not null),
runs as (
  select *, year(day) as year from dated where day >= date '2020-01-01' and day < date '2025-07-01'),
totals as (
  select athlete_id, year, count(*) as runs, sum(distance) as metres, sum(moving_time) as seconds,
         sum(total_elevation_gain) as climb, max(distance) as longest
  from runs group by all),
weeks as (
  select athlete_id, year, cast(date_trunc('week', day) as date) as week, sum(distance) as metres from runs group by all),
best as (
  select * from weeks where metres is not null
  qualify row_number() over (partition by athlete_id, year order by metres desc, week) = 1),
islands as (
  select athlete_id, year, day, day - cast(row_number() over (partition by athlete_id, year order by day) as integer) as island
  from (select distinct athlete_id, year, day from runs)),
streaks as (
  select athlete_id, year, count(*) as days, min(day) as start from islands group by athlete_id, year, island
  qualify row_number() over (partition by athlete_id, year order by count(*) desc, min(day)) = 1)
select t.athlete_id, cast(t.year as bigint) as year, t.runs, cast(t.metres as double) / 1000 as km, cast(t.seconds as double) / 3600 as hours,
       cast(t.climb as double) as climb_m, cast(t.longest as double) / 1000 as longest_km,
       b.week as best_week, cast(b.metres as double) / 1000 as best_week_km, s.days as streak_days, s.start as streak_start
from totals t join streaks s using (athlete_id, year) left join best b using (athlete_id, year)
