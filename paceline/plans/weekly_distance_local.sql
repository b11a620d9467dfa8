-- km per Monday week of the US/Pacific calendar over [2025-01-01, 2025-07-01)
select cast(date_trunc('week', cast(timezone('US/Pacific', start_date) as date)) as date) as week,
       cast(sum(distance) * 0.001 as double) as weekly_distance
from activities
where activity_type = 'Run' and start_date is not null
  and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
  and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01'
group by 1
order by 1
