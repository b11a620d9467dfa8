-- per staged run: rows, distinct and null ids, repeated ids and first staging time
with per_id as (
  select run_id, id, count(*) as n, min(staged_at) as first from staged_activities group by run_id, id)
select run_id, cast(sum(n) as bigint) as row_count, cast(count(id) as bigint) as distinct_ids,
       cast(coalesce(sum(n) filter (where id is null), 0) as bigint) as null_ids,
       cast(count(*) filter (where id is not null and n > 1) as bigint) as repeated_ids,
       min(first) as first_staged_at
from per_id group by run_id
