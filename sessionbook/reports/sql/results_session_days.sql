-- The publication days of each session, with the null session read as 3.
select securityid, boardid, coalesce(tradingsession, 3) as tradingsession, id_iss,
       list(distinct dt order by dt) as trading_days, count(distinct dt)::int as day_count,
       min(dt) as first_day, max(dt) as last_day
from $dated_feed_rows
group by all
