-- every row the merge of the smallest staged run writes, labelled update, keep or insert (none when a matched id repeats)
with b as (
  select id, start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type, athlete_id
  from staged_activities where run_id = (select min(run_id) from staged_activities)),
bc as (select id, count(*) as n from b where id is not null group by id),
tid as (select distinct id from activities where id is not null),
conflict as (select count(*) > 0 as c from bc join tid using (id) where n > 1),
u as (select b.* from b join bc using (id) where bc.n = 1),
merged as (
  select case when u.id is null then 'keep' else 'update' end as action, a.id,
         case when u.id is null then a.start_date else u.start_date end as start_date,
         case when u.id is null then a.distance else u.distance end as distance,
         case when u.id is null then a.elapsed_time else u.elapsed_time end as elapsed_time,
         case when u.id is null then a.moving_time else u.moving_time end as moving_time,
         case when u.id is null then a.total_elevation_gain else u.total_elevation_gain end as total_elevation_gain,
         case when u.id is null then a.activity_type else u.activity_type end as activity_type,
         case when u.id is null then a.athlete_id else u.athlete_id end as athlete_id
  from activities a left join u on a.id = u.id
  union all
  select 'insert', * from b where id is null or id not in (select id from tid))
select * from merged where not (select c from conflict)
