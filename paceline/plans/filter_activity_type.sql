-- activity rows whose type is exactly 'Run'
select id, start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type, athlete_id
from activities where activity_type = 'Run'
