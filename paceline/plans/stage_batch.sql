-- typed records of every complete run that holds no unconvertible value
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
  select *, case when missing = stop then 'missing_page' else event_kind end as reason from t),
els as (
  select p.run_id, p.page_no, cast(i - 1 as integer) as position, json_extract(p.body, '$[' || (i - 1) || ']') as el
  from pages p join u on p.run_id = u.run_id and u.reason = 'complete' and p.page_no < u.stop,
       range(1, cast(json_array_length(p.body) as bigint) + 1) t(i)),
recs as (
  select run_id, page_no, position,
         json_extract_string(el, '$.id') as id_t, json_extract_string(el, '$.start_date') as sd_t,
         json_extract_string(el, '$.distance') as d_t, json_extract_string(el, '$.elapsed_time') as e_t,
         json_extract_string(el, '$.moving_time') as m_t, json_extract_string(el, '$.total_elevation_gain') as g_t,
         json_extract_string(el, '$.type') as activity_type
  from els where json_type(el) = 'OBJECT'),
typed as (
  select *,
         case when regexp_full_match(id_t, '-?[0-9]+') then try_cast(id_t as bigint) end as id,
         case when regexp_full_match(sd_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
              then try_cast(sd_t as timestamptz) end as start_date,
         case when regexp_full_match(d_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') then try_cast(d_t as decimal(38,9)) end as distance,
         case when regexp_full_match(e_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') then try_cast(e_t as decimal(38,9)) end as elapsed_time,
         case when regexp_full_match(m_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') then try_cast(m_t as decimal(38,9)) end as moving_time,
         case when regexp_full_match(g_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') then try_cast(g_t as decimal(38,9)) end as total_elevation_gain
  from recs),
flagged as (
  select *, (id_t is not null and id is null) or (sd_t is not null and start_date is null)
            or (d_t is not null and distance is null) or (e_t is not null and elapsed_time is null)
            or (m_t is not null and moving_time is null) or (g_t is not null and total_elevation_gain is null) as bad
  from typed),
bad_runs as (select distinct run_id from flagged where bad)
select run_id, page_no, position, id, start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type
from flagged where run_id not in (select run_id from bad_runs)
