-- run rows from 2025-01-01 00:00 UTC onward, no upper bound
select id, start_date, distance, activity_type, athlete_id
from activities
where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00'
