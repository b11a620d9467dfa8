-- run rows whose US/Pacific local date lies in [2025-01-01, 2025-07-01)
select id, start_date, distance, activity_type, athlete_id
from activities
where activity_type = 'Run' and start_date is not null
  and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
  and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01'
