-- The last day of each session in the register and in the feeds.
with published as (
    select securityid, boardid, tradingsession, id_iss, max(dt) as last_day, count(*) as n
    from $valid_feed_rows
    group by all
)
select coalesce(t.securityid, s.securityid) as securityid,
       coalesce(t.boardid, s.boardid) as boardid,
       coalesce(t.tradingsession, s.tradingsession) as tradingsession,
       coalesce(t.id_iss, s.id_iss) as id_iss,
       t.id, t.max_dayoftrade as stored_last_day, s.last_day as feed_last_day,
       coalesce(s.n, 0) as feed_rows,
       case when t.id is null then 'feed_only'
            when s.n is null then 'register_only'
            when s.last_day > t.max_dayoftrade then 'feed_ahead'
            when s.last_day < t.max_dayoftrade then 'feed_behind'
            when s.last_day = t.max_dayoftrade then 'level'
            else 'unknown' end as match_state
from session_register t
full join published s on $same_session
