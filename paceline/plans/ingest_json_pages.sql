-- one row per JSON object element of every status-200 page whose body is a JSON array, fields as text
with pages as (select distinct run_id, page_no, fetched_at, http_status, body from activity_pages),
arrays as (
  select run_id, page_no, body from pages
  where http_status = 200 and coalesce(case when json_valid(body) then json_type(body) = 'ARRAY' end, false)),
els as (
  select run_id, page_no, cast(i - 1 as integer) as position, json_extract(body, '$[' || (i - 1) || ']') as el
  from arrays, range(1, cast(json_array_length(body) as bigint) + 1) t(i))
select run_id, page_no, position,
       json_extract_string(el, '$.id') as id,
       json_extract_string(el, '$.start_date') as start_date,
       json_extract_string(el, '$.distance') as distance,
       json_extract_string(el, '$.elapsed_time') as elapsed_time,
       json_extract_string(el, '$.moving_time') as moving_time,
       json_extract_string(el, '$.total_elevation_gain') as total_elevation_gain,
       json_extract_string(el, '$.type') as type,
       json_extract_string(el, '$.name') as name,
       json_extract_string(el, '$.athlete.id') as athlete_ref
from els where json_type(el) = 'OBJECT'
