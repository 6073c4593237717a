-- The admission dates of each security and board to the four trading sessions.
select securityid, boardid,
       min(begin_session_date) filter (tradingsession = 0) as morning_from,
       min(begin_session_date) filter (tradingsession = 1) as main_from,
       min(begin_session_date) filter (tradingsession = 2) as evening_from,
       min(begin_session_date) filter (tradingsession = 3 or tradingsession is null)
           as results_from,
       count(*) as session_count,
       count(*) - count(end_session_date) as open_count,
       if(open_count = 0, max(end_session_date), null) as ended_on
from session_register
group by securityid, boardid
