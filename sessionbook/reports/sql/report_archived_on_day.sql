-- The copies archived on the day before the run, beside their register rows.
select h.id, h.register_id, h.securityid, h.boardid, h.tradingsession, h.id_iss, h.dt,
       h.end_session_date as old_end, r.end_session_date as new_end,
       h.max_dayoftrade as old_last_day, r.max_dayoftrade as new_last_day,
       h.matdate as old_matdate, r.matdate as new_matdate,
       case when r.id is null then 'missing'
            when new_end is null then 'open'
            when new_end = old_end then 'end_kept'
            else 'end_moved' end as outcome,
       rank() over (order by h.dt desc) as sort_rank
from session_history h left join session_register r on r.id = h.register_id
where (h.dt at time zone 'UTC')::date = $run_day - 1
