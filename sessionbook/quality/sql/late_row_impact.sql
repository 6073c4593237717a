-- Sessions with late rows, and their bounds with and without them.
select securityid, boardid, tradingsession, id_iss,
       count(*) filter (lateness > 0) as late_rows,
       max(lateness) // 1_000_000 as worst_delay_seconds,
       min(dt) as first_day,
       max(dt) as last_day,
       min(dt) filter (lateness <= 0) as timely_first_day,
       max(dt) filter (lateness <= 0) as timely_last_day,
       coalesce(first_day != timely_first_day or last_day != timely_last_day, true) as bounds_moved
from $feed_rows_with_lateness
group by securityid, boardid, tradingsession, id_iss
having late_rows > 0
