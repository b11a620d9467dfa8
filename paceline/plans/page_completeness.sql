-- the sequential page walk of every run: complete, or the first conflicting, missing, error or capped page
with pages as (select distinct run_id, page_no, fetched_at, http_status, body from activity_pages),
pp as (
  select run_id, page_no, count(*) as copies,
         bool_and(http_status = 200 and coalesce(case when json_valid(body) then json_type(body) = 'ARRAY' end, false)) as is_array,
         max(case when http_status = 200 and coalesce(case when json_valid(body) then json_type(body) = 'ARRAY' end, false)
                  then json_array_length(body) end) as n
  from pages where page_no between 1 and 100 group by run_id, page_no),
ev as (
  select *, row_number() over (partition by run_id order by page_no) as rk,
         case when copies > 1 then 'conflicting_page' when not is_array then 'page_error'
              when n = 0 then 'complete' when page_no = 100 then 'page_cap' end as event
  from pp),
runs as (select run_id from sync_runs union select run_id from activity_pages),
per as (
  select r.run_id,
         min(ev.page_no) filter (where ev.event is not null) as event_page,
         arg_min(ev.event, ev.page_no) filter (where ev.event is not null) as event_kind,
         min(ev.rk) filter (where ev.page_no <> ev.rk) as gap,
         count(ev.page_no) as present
  from runs r left join ev on r.run_id = ev.run_id group by r.run_id),
s as (
  select *, case when coalesce(gap, present + 1) <= 100 then coalesce(gap, present + 1) end as missing from per),
t as (
  select *,
         case when event_page is null then missing when missing is null then event_page
              else least(event_page, missing) end as stop
  from s),
u as (
  select *, case when missing = stop then 'missing_page' else event_kind end as reason from t)
select u.run_id,
       case when u.reason = 'complete' then 'complete' else 'failed' end as status,
       case when u.reason = 'complete' then null else u.reason end as reason,
       cast(u.stop as integer) as pages_used,
       case when u.reason = 'complete'
            then cast(coalesce((select sum(ev.n) from ev where ev.run_id = u.run_id and ev.page_no < u.stop), 0) as bigint)
       end as record_count
from u
