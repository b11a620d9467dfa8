-- the six-line UTC status text at 2025-07-01 (181 days elapsed, 184 left) for a 2000 km goal,
-- rounded half away from zero in exact integer hundredths
with t as (
  select sum(distance) as m from activities
  where activity_type = 'Run' and start_date >= timestamptz '2025-01-01 00:00:00+00')
select case when m is null then null else 'Current KMs: ' || (case when (cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 and ((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) >= (cast(1000 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) >= (cast(1000 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) >= (cast(1000 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || 'KM' || chr(10) || 'Current end of year KM pace: ' || (case when (cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100) < 0 and ((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(181000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(181000 as hugeint) * 1000000000)) >= (cast(181000 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(181000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(181000 as hugeint) * 1000000000)) >= (cast(181000 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(181000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(181000 as hugeint) * 1000000000)) >= (cast(181000 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || 'KM' || chr(10) || '' || chr(10) || 'Daily needed KMs for twΩm: ' || (case when (cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100) < 0 and ((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 1 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || 'KM (' || (case when (cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 and ((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1 as hugeint) * 1000000000)) >= (cast(1 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1 as hugeint) * 1000000000)) >= (cast(1 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1 as hugeint) * 1000000000)) >= (cast(1 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || ' days left)' || chr(10) || 'Weekly needed KMs for twΩm: ' || (case when (cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100) < 0 and ((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) // (cast(184000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 7 * 100)) % (cast(184000 as hugeint) * 1000000000)) >= (cast(184000 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || 'KM (' || (case when (cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 and ((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) >= (cast(7 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) >= (cast(7 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) >= (cast(7 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || ' weeks left)' || chr(10) || 'Monthly needed KMs for twΩm: ' || (case when (cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100) < 0 and ((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) // (cast(368000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) % (cast(368000 as hugeint) * 1000000000)) >= (cast(368000 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) // (cast(368000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) % (cast(368000 as hugeint) * 1000000000)) >= (cast(368000 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) // (cast(368000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(((2000000 - m)) * 1000000000 as hugeint) * 61 * 100)) % (cast(368000 as hugeint) * 1000000000)) >= (cast(368000 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || 'KM (' || (case when (cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100) < 0 and ((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) >= (cast(61 as hugeint) * 1000000000) then 1 else 0 end) > 0 then '-' else '' end || regexp_replace(regexp_replace(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) >= (cast(61 as hugeint) * 1000000000) then 1 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((184) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) >= (cast(61 as hugeint) * 1000000000) then 1 else 0 end) % 100 as varchar), 2, '0'), '(\.[0-9]*?)0+$', '\1'), '\.$', '')) || ' months left)' end as status
from t
