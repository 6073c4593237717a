-- The bounds of each bond session.
select securityid, boardid, tradingsession, id_iss,
       min(dt) as begin_session_date, max(dt) as max_dayoftrade,
       max(lasttradedate) as max_lasttradedate, max(loaded_at) as last_loaded_at,
       count(*) as row_count
from $dated_feed_rows
where asset_class = 'bond'
group by all
