-- UTC year-to-date km at 2025-07-01 with its day counters
select cast(sum(distance) * 0.001 as double) as total_distance,
       cast(181 as bigint) as day_of_year, cast(184 as bigint) as days_remaining
from activities
where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00'
