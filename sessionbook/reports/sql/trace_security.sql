-- Share QLUMO in the history, and on board KSNG in the register and the main feed.
select 'history' as origin, id as row_id, securityid, boardid, tradingsession, id_iss, shortname,
       begin_session_date, end_session_date, max_dayoftrade as trading_day, dt as recorded_at,
       null::bigint as sort_rank
from session_history
where securityid = 'QLUMO'
union all
select 'register', id, securityid, boardid, tradingsession, id_iss, shortname,
       begin_session_date, end_session_date, max_dayoftrade, update_date, null
from session_register
where securityid = 'QLUMO' and boardid = 'KSNG'
union all
select 'feed', null, securityid, boardid, tradingsession, id_iss, shortname,
       null, null, dt, loaded_at, rank() over (order by dt desc nulls first)
from share_main
where securityid = 'QLUMO' and boardid = 'KSNG'
