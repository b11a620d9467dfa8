-- athletes whose time zone is null or not an IANA zone name
select athlete_id, time_zone, case when time_zone is null then 'null' else 'invalid' end as issue
from athletes
where time_zone is null or time_zone not in (select name from pg_timezone_names())
