-- the activity table after the first sync run: its in-window (or undated) typed records merged by id when every check passes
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
bad_runs as (select distinct run_id from flagged where bad),
args as (
  select run_id, athlete_id, start_arg, end_arg, cast(timezone('UTC', started_at) as date) as run_day,
         case when regexp_full_match(start_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(start_arg, '-', 1) as bigint), cast(split_part(start_arg, '-', 2) as bigint),
                                 cast(split_part(start_arg, '-', 3) as bigint))) end as s,
         case when regexp_full_match(end_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              then try(make_date(cast(split_part(end_arg, '-', 1) as bigint), cast(split_part(end_arg, '-', 2) as bigint),
                                 cast(split_part(end_arg, '-', 3) as bigint))) end as e
  from sync_runs),
w as (
  select run_id, athlete_id, (start_arg is null or s is not null) and (end_arg is null or e is not null) as valid,
         timezone('UTC', cast(coalesce(s, run_day - 3) as timestamp)) as window_start,
         timezone('UTC', cast(coalesce(e, run_day + 1) as timestamp)) as window_end
  from args),
counts as (
  select f.run_id, bool_or(f.bad) as any_bad,
         count(*) filter (where f.start_date is null or (f.start_date >= w.window_start and f.start_date < w.window_end)) as inside
  from flagged f join w using (run_id) group by f.run_id),
r as (
  select w.run_id, w.athlete_id,
         case when not w.valid then 'bad_arguments'
              when u.reason <> 'complete' then u.reason
              when coalesce(c.any_bad, false) then 'bad_record'
              else 'ok' end as status,
         (select sum(ev.n) from ev where ev.run_id = w.run_id and ev.page_no < u.stop) as recs,
         coalesce(c.inside, 0) as inside
  from w join u on w.run_id = u.run_id left join counts c on w.run_id = c.run_id),
first_run as (select min(run_id) as run_id from sync_runs),
ok_run as (select r.run_id from r join first_run using (run_id) where r.status = 'ok'),
b as (
  select f.id, f.start_date, f.distance, f.elapsed_time, f.moving_time, f.total_elevation_gain, f.activity_type, w.athlete_id
  from flagged f join w using (run_id) join ok_run using (run_id)
  where f.start_date is null or (f.start_date >= w.window_start and f.start_date < w.window_end)),
bc as (select id, count(*) as n from b where id is not null group by id),
tid as (select distinct id from activities where id is not null),
conflict as (select count(*) > 0 as c from bc join tid using (id) where n > 1),
hit as (select b.* from b join bc using (id) where bc.n = 1),
merged as (
  select a.id,
         case when hit.id is null then a.start_date else hit.start_date end as start_date,
         case when hit.id is null then a.distance else hit.distance end as distance,
         case when hit.id is null then a.elapsed_time else hit.elapsed_time end as elapsed_time,
         case when hit.id is null then a.moving_time else hit.moving_time end as moving_time,
         case when hit.id is null then a.total_elevation_gain else hit.total_elevation_gain end as total_elevation_gain,
         case when hit.id is null then a.activity_type else hit.activity_type end as activity_type,
         case when hit.id is null then a.athlete_id else hit.athlete_id end as athlete_id
  from activities a left join hit on a.id = hit.id
  union all
  select * from b where id is null or id not in (select id from tid))
select * from merged where not (select c from conflict)
union all
select * from activities where (select c from conflict)
