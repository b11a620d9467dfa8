-- the newest staged run of every non-null id, with its values when that run holds the id once
with per_run as (
  select id, run_id, count(*) as copies, any_value(start_date) as start_date, any_value(distance) as distance,
         any_value(activity_type) as activity_type, any_value(athlete_id) as athlete_id
  from staged_activities where id is not null group by id, run_id),
newest as (select *, row_number() over (partition by id order by run_id desc) as rn from per_run)
select id, run_id, cast(copies as bigint) as copies,
       case when copies = 1 then start_date end as start_date,
       case when copies = 1 then distance end as distance,
       case when copies = 1 then activity_type end as activity_type,
       case when copies = 1 then athlete_id end as athlete_id
from newest where rn = 1
