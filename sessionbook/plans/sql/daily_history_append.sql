-- The history after the daily run, without the ids of new rows.
select id, register_id, securityid, boardid, tradingsession, id_iss, shortname, typecode, matdate,
       begin_session_date, end_session_date, max_lasttradedate, max_dayoftrade,
       is_traded, listed_from, listed_till, add_date, update_date, dt
from session_history
union all select null, * from $bond_history_capture
union all select null, * from $share_history_capture
