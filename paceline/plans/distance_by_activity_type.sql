-- activity count and km per athlete, UTC year and raw activity type
select athlete_id, cast(year(timezone('UTC', start_date)) as bigint) as year, activity_type,
       cast(count(*) as bigint) as activities, cast(sum(distance) * 0.001 as double) as total_km
from activities where start_date is not null
group by 1, 2, 3
