-- calendar fields of every dated activity in US/Pacific and UTC
with d as (
  select id, start_date,
         cast(timezone('US/Pacific', start_date) as date) as local_date,
         cast(timezone('UTC', start_date) as date) as utc_date
  from activities where start_date is not null)
select id, start_date, local_date, utc_date,
       cast(date_trunc('week', local_date) as date) as local_week,
       cast(utc_date - cast(dayofweek(utc_date) as integer) as date) as utc_sunday_week,
       cast(year(local_date) as bigint) as local_year, cast(dayofyear(local_date) as bigint) as local_day_of_year,
       cast(year(utc_date) as bigint) as utc_year, cast(dayofyear(utc_date) as bigint) as utc_day_of_year,
       cast(dayofyear(make_date(year(utc_date), 12, 31)) as bigint) as utc_days_in_year
from d
