-- Session counts for every subset of board, type and trading session.
select grouping(boardid, typecode, tradingsession)::int as rolled_up,
       boardid, typecode, tradingsession,
       count(*) as session_count,
       count(distinct securityid) as security_count,
       count(*) - count(end_session_date) as open_count,
       count(end_session_date) filter (matdate < $run_day) as matured_count,
       count(end_session_date) filter (matdate is null or matdate >= $run_day) as silent_count
from session_register
group by cube (boardid, typecode, tradingsession)
having count(*) > 0
