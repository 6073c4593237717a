-- The admission date of each session, with the null session read as 3.
select securityid, boardid, coalesce(r.tradingsession, 3) as tradingsession, id_iss,
       min(r.begin_session_date) as begin_session_date,
       count(*) as register_rows,
       first(r.tradingsession is null and r.begin_session_date is not null
             order by r.begin_session_date nulls last, r.tradingsession nulls last)
           as from_null_session
from session_register r
group by all
