-- History rows whose archived stamp is of the day before the run.
select id, register_id, securityid, boardid, tradingsession, id_iss, shortname, typecode, matdate,
       begin_session_date, end_session_date, max_lasttradedate, max_dayoftrade,
       is_traded, listed_from, listed_till, add_date, update_date, dt,
       rank() over (order by update_date desc) as sort_rank
from session_history
where (update_date at time zone 'UTC')::date = $run_day - 1
