-- The daily checks at which a share session is first known or changes its state.
with shares as (
    select *, loaded_at at time zone 'UTC' as arrival
    from $dated_feed_rows
    where asset_class = 'share'
),
checks as (
    select securityid, boardid, tradingsession, id_iss,
           unnest(range(min(arrival)::date, $run_day + 1, interval 1 day))::date as check_day
    from shares
    group by securityid, boardid, tradingsession, id_iss
),
states as (
    select t.*, max(s.dt) as last_day,
           if(min(t.check_day - s.dt) > $run_day - $silent_before, 'closed', 'open')
               as session_state
    from checks t
    join shares s on $same_session and s.arrival <= t.check_day + interval 10 hours
    group by all
),
changes as (
    select * from states
    qualify session_state is distinct from lag(session_state) over (
        partition by securityid, boardid, tradingsession, id_iss order by check_day)
)
select securityid, boardid, tradingsession, id_iss,
       (row_number() over (
           partition by securityid, boardid, tradingsession, id_iss order by check_day))::int
           as event_no,
       check_day, session_state, last_day
from changes
