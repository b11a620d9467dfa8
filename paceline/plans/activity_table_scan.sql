-- the activity table as stored, with its fixed columns
select id, start_date, distance, elapsed_time, moving_time, total_elevation_gain, activity_type, athlete_id
from activities
