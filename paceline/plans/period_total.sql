-- km over the US/Pacific half-year [2025-01-01, 2025-07-01)
select cast(sum(distance) * 0.001 as double) as current_year_distance
from activities
where activity_type = 'Run' and start_date is not null
  and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
  and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01'
