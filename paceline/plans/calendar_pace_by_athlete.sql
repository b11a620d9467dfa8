-- UTC calendar pace per athlete at 2025-07-01 against their own goal
with prof as (
  select athlete_id, coalesce(cast(goal_km as double), 2000) as goal_km from athletes),
ids as (
  select athlete_id from athletes union select athlete_id from activities),
everyone as (
  select ids.athlete_id, coalesce(prof.goal_km, 2000) as goal_km from ids left join prof using (athlete_id)),
ytd as (
  select athlete_id, sum(distance) as m from activities
  where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00' group by 1),
tot as (
  select e.athlete_id, e.goal_km, cast(y.m * 0.001 as double) as t from everyone e left join ytd y using (athlete_id))
select athlete_id, t as total_distance, t / 181 as daily_average, t / 181 * 184 + t as end_of_year_pace,
       (goal_km - t) / 184 as daily_needed_km, (goal_km - t) / 184 * 7 as weekly_needed_km,
       (goal_km - t) / 184 * 30.5 as monthly_needed_km
from tot
