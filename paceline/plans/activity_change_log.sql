-- columns each matched row would change when the smallest staged run is merged
with b as (select * from staged_activities where run_id = (select min(run_id) from staged_activities)),
p as (
  select a.id,
         list_filter([
           case when a.start_date is distinct from b.start_date then 'start_date' end,
           case when a.distance is distinct from b.distance then 'distance' end,
           case when a.elapsed_time is distinct from b.elapsed_time then 'elapsed_time' end,
           case when a.moving_time is distinct from b.moving_time then 'moving_time' end,
           case when a.total_elevation_gain is distinct from b.total_elevation_gain then 'total_elevation_gain' end,
           case when a.activity_type is distinct from b.activity_type then 'activity_type' end,
           case when a.athlete_id is distinct from b.athlete_id then 'athlete_id' end], lambda x: x is not null) as changed,
         a.distance as old_distance, b.distance as new_distance
  from activities a join b on a.id = b.id)
select * from p where len(changed) > 0
