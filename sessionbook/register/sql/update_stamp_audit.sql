-- The stamp of each matched register row, and its reason.
select s.asset_class, t.id, $stamp_reason as reason,
       if(reason = 'kept', t.update_date, $run_time) as update_date
from session_register t
join $session_sources s on $same_session
