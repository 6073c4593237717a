-- One row per class and session of the valid feed rows in "deliveries".
select asset_class, securityid, boardid, tradingsession, id_iss,
       unnest(first(
           {'shortname': shortname, 'typecode': typecode, 'matdate': matdate}
           order by dt, loaded_at, shortname nulls last, typecode nulls last, matdate nulls last)),
       min(dt) as begin_session_date,
       max(dt) as max_dayoftrade,
       max(lasttradedate) as max_lasttradedate
from deliveries
group by asset_class, securityid, boardid, tradingsession, id_iss
