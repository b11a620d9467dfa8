-- the ten data-quality counts of the activity table at as-of 2025-07-01
with ids as (select id, count(*) as n from activities where id is not null group by id),
rows_ as (select count(*) as n from (select distinct * from activities))
select 'null_id' as "check", cast(count(*) filter (where id is null) as bigint) as row_count from activities
union all select 'repeated_id_rows', cast(coalesce(sum(n) filter (where n >= 2), 0) as bigint) from ids
union all select 'exact_repeat_rows', cast((select count(*) from activities) - (select n from rows_) as bigint)
union all select 'null_start_date', cast(count(*) filter (where start_date is null) as bigint) from activities
union all select 'null_distance', cast(count(*) filter (where distance is null) as bigint) from activities
union all select 'negative_distance', cast(count(*) filter (where distance < 0) as bigint) from activities
union all select 'null_activity_type', cast(count(*) filter (where activity_type is null) as bigint) from activities
union all select 'near_run_type', cast(count(*) filter (where activity_type <> 'Run' and lower(trim(activity_type)) = 'run') as bigint) from activities
union all select 'future_start', cast(count(*) filter (where start_date >= timestamptz '2025-07-01 00:00:00+00') as bigint) from activities
union all select 'before_2020', cast(count(*) filter (where start_date < timestamptz '2020-01-01 00:00:00+00') as bigint) from activities
