-- non-null ids stored in more than one row, with row, version and athlete counts
with v as (
  select id, athlete_id, count(*) as n from activities where id is not null
  group by id, start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type, athlete_id)
select id, cast(sum(n) as bigint) as row_count, cast(count(*) as bigint) as distinct_rows,
       cast(count(distinct athlete_id) as bigint) as athletes
from v group by id having sum(n) >= 2
