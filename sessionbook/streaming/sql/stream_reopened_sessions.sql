-- Closed register rows with feed rows after their last day.
select t.id, t.end_session_date, min(s.dt) as first_new_day, max(s.dt) as last_new_day,
       min(s.loaded_at) as first_loaded_at, count(*) as new_rows
from session_register t
join $feed_union s on $same_session
where t.end_session_date is not null and s.dt > t.max_dayoftrade
group by all
