-- per athlete: total run metres and its km text, half to even and half away from zero
with t as (
  select athlete_id, sum(distance) filter (where activity_type = 'Run') as total_m from activities group by athlete_id),
k as (select athlete_id, total_m, cast(total_m as decimal(38,12)) / 1000 as km from t)
select athlete_id, total_m,
       case when km < 0 then '-' else '' end || cast(cast(round_even(abs(km), 2) as decimal(38,2)) as varchar) as even_text,
       regexp_replace(regexp_replace(cast(cast(round(km, 2) as decimal(38,2)) as varchar), '(\.[0-9]*?)0+$', '\1'), '\.$', '') as up_text
from k
