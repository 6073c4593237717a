-- Every feed row with the bounds of its session.
select asset_class, securityid, boardid, tradingsession, id_iss, dt, loaded_at,
       min(dt) over w as begin_session_date,
       max(dt) over w as max_dayoftrade,
       max(lasttradedate) over w as max_lasttradedate
from $feed_union
window w as (partition by asset_class, securityid, boardid, tradingsession, id_iss)
