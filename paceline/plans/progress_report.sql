-- the nine-line progress text for a 2000 km goal from the US/Pacific half-year total (day 182 of 365),
-- rounded half to even in exact integer hundredths
with t as (
  select sum(distance) as m from activities
  where activity_type = 'Run' and start_date is not null
    and cast(timezone('US/Pacific', start_date) as date) >= date '2025-01-01'
    and cast(timezone('US/Pacific', start_date) as date) < date '2025-07-01')
select case when m is null then null else 'Current year KMs: ' || (case when (cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) > (cast(1000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) = (cast(1000 as hugeint) * 1000000000) then (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) > (cast(1000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(1000 as hugeint) * 1000000000)) = (cast(1000 as hugeint) * 1000000000) then (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(1000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM' || chr(10) || 'Current end of year KM pace: ' || (case when (cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(182000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(182000 as hugeint) * 1000000000)) > (cast(182000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(182000 as hugeint) * 1000000000)) = (cast(182000 as hugeint) * 1000000000) then (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(182000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(182000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(182000 as hugeint) * 1000000000)) > (cast(182000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) % (cast(182000 as hugeint) * 1000000000)) = (cast(182000 as hugeint) * 1000000000) then (abs((cast(cast((m) as decimal(38,9)) * 1000000000 as hugeint) * 365 * 100)) // (cast(182000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM' || chr(10) || '' || chr(10) || 'Daily needed KMs for twΩm: ' || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(183000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(183000 as hugeint) * 1000000000)) > (cast(183000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(183000 as hugeint) * 1000000000)) = (cast(183000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(183000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(183000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(183000 as hugeint) * 1000000000)) > (cast(183000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(183000 as hugeint) * 1000000000)) = (cast(183000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(183000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM (183 days left) at 7 runs per week' || chr(10) || chr(9) || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(1098000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(1098000 as hugeint) * 1000000000)) > (cast(1098000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(1098000 as hugeint) * 1000000000)) = (cast(1098000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(1098000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(1098000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(1098000 as hugeint) * 1000000000)) > (cast(1098000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(1098000 as hugeint) * 1000000000)) = (cast(1098000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(1098000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM at 6 runs per week' || chr(10) || chr(9) || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(915000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(915000 as hugeint) * 1000000000)) > (cast(915000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(915000 as hugeint) * 1000000000)) = (cast(915000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(915000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(915000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(915000 as hugeint) * 1000000000)) > (cast(915000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(915000 as hugeint) * 1000000000)) = (cast(915000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(915000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM at 5 runs per week' || chr(10) || chr(9) || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(732000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(732000 as hugeint) * 1000000000)) > (cast(732000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(732000 as hugeint) * 1000000000)) = (cast(732000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(732000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(732000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(732000 as hugeint) * 1000000000)) > (cast(732000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(732000 as hugeint) * 1000000000)) = (cast(732000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(732000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM at 4 runs per week' || chr(10) || 'Weekly needed KMs for twΩm: ' || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(183000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(183000 as hugeint) * 1000000000)) > (cast(183000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(183000 as hugeint) * 1000000000)) = (cast(183000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(183000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(183000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(183000 as hugeint) * 1000000000)) > (cast(183000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) % (cast(183000 as hugeint) * 1000000000)) = (cast(183000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 7 * 100)) // (cast(183000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM (' || (case when (cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) > (cast(7 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) = (cast(7 as hugeint) * 1000000000) then (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) > (cast(7 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) % (cast(7 as hugeint) * 1000000000)) = (cast(7 as hugeint) * 1000000000) then (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 1 * 100)) // (cast(7 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' weeks left)' || chr(10) || 'Monthly needed KMs for twΩm: ' || (case when (cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) // (cast(366000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) % (cast(366000 as hugeint) * 1000000000)) > (cast(366000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) % (cast(366000 as hugeint) * 1000000000)) = (cast(366000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) // (cast(366000 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) // (cast(366000 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) % (cast(366000 as hugeint) * 1000000000)) > (cast(366000 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) % (cast(366000 as hugeint) * 1000000000)) = (cast(366000 as hugeint) * 1000000000) then (abs((cast(cast(((2000000 - m)) as decimal(38,9)) * 1000000000 as hugeint) * 61 * 100)) // (cast(366000 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' KM (' || (case when (cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100) < 0 then '-' else '' end || cast(((abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) > (cast(61 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) = (cast(61 as hugeint) * 1000000000) then (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) % 2 else 0 end) // 100 as varchar) || '.' || lpad(cast(((abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) + case when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) > (cast(61 as hugeint) * 1000000000) then 1 when 2 * (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) % (cast(61 as hugeint) * 1000000000)) = (cast(61 as hugeint) * 1000000000) then (abs((cast(cast((183) as decimal(38,9)) * 1000000000 as hugeint) * 2 * 100)) // (cast(61 as hugeint) * 1000000000)) % 2 else 0 end) % 100 as varchar), 2, '0')) || ' months left)' end as report
from t
