-- run records that start outside their run's window, with whole days outside
with pages as (select distinct run_id, page_no, fetched_at, http_status, body from activity_pages),
arrays as (
  select run_id, page_no, body from pages
  where http_status = 200 and coalesce(case when json_valid(body) then json_type(body) = 'ARRAY' end, false)),
els as (
  select run_id, page_no, cast(i - 1 as integer) as position, json_extract(body, '$[' || (i - 1) || ']') as el
  from arrays, range(1, cast(json_array_length(body) as bigint) + 1) t(i)),
recs as (
  select run_id, page_no, position, json_extract_string(el, '$.start_date') as sd
  from els where json_type(el) = 'OBJECT'),
a as (
  select run_id, start_arg, end_arg, cast(timezone('UTC', started_at) as date) as run_day,
         case when regexp_full_match(start_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(start_arg, '-', 1) as bigint), cast(split_part(start_arg, '-', 2) as bigint),
                                 cast(split_part(start_arg, '-', 3) as bigint))) end as s,
         case when regexp_full_match(end_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(end_arg, '-', 1) as bigint), cast(split_part(end_arg, '-', 2) as bigint),
                                 cast(split_part(end_arg, '-', 3) as bigint))) end as e
  from sync_runs),
w as (
  select run_id, timezone('UTC', cast(coalesce(s, run_day - 3) as timestamp)) as window_start,
         timezone('UTC', cast(coalesce(e, run_day + 1) as timestamp)) as window_end
  from a where (start_arg is null or s is not null) and (end_arg is null or e is not null)),
typed as (
  select run_id, page_no, position,
         case when regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              then try_cast(sd as timestamptz) end as start_date
  from recs)
select t.run_id, t.page_no, t.position, t.start_date, w.window_start, w.window_end,
       cast(case when t.start_date < w.window_start
                 then floor((epoch_us(w.window_start) - epoch_us(t.start_date)) / 86400000000)
                 else floor((epoch_us(t.start_date) - epoch_us(w.window_end)) / 86400000000) end as bigint) as days_outside
from typed t join w using (run_id)
where t.start_date is not null and (t.start_date < w.window_start or t.start_date >= w.window_end)
