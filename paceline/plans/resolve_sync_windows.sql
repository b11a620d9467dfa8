-- each sync run's half-open UTC window from its date arguments (defaults: run date - 3 days, run date + 1 day)
with a as (
  select run_id, athlete_id, start_arg, end_arg, cast(timezone('UTC', started_at) as date) as run_day,
         case when regexp_full_match(start_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(start_arg, '-', 1) as bigint), cast(split_part(start_arg, '-', 2) as bigint),
                                 cast(split_part(start_arg, '-', 3) as bigint))) end as s,
         case when regexp_full_match(end_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(end_arg, '-', 1) as bigint), cast(split_part(end_arg, '-', 2) as bigint),
                                 cast(split_part(end_arg, '-', 3) as bigint))) end as e
  from sync_runs),
v as (select *, (start_arg is null or s is not null) and (end_arg is null or e is not null) as valid from a)
select run_id, athlete_id, valid,
       case when valid then timezone('UTC', cast(coalesce(s, run_day - 3) as timestamp)) end as window_start,
       case when valid then timezone('UTC', cast(coalesce(e, run_day + 1) as timestamp)) end as window_end
from v
