-- Register rows that the bond feeds send to the history.
select t.id as register_id, t.* exclude (id), $run_time as dt
from $stored_register t
join $bond_session_source s on $same_session
where t.end_session_date is not null
  and t.matdate > $run_day
  and t.matdate <> s.matdate
  and t.max_dayoftrade <> s.max_dayoftrade
