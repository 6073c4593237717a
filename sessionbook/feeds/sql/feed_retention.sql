-- The rows of each feed, board and day that stay live or are archived, four weeks back.
with needed as (
    select feed, securityid, boardid, tradingsession, id_iss,
           [min(dt), max(dt),
            first(dt order by lasttradedate desc, dt) filter (lasttradedate is not null)] as days
    from $valid_feed_rows
    group by all
),
judged as (
    select s.feed, s.boardid, s.dt,
           coalesce(s.dt >= $run_day - 28, true)
               or (s.reasons = '' and list_contains(t.days, s.dt)) as live
    from $checked_feed_rows s left join needed t on s.feed = t.feed and $same_session
)
select feed, boardid, dt,
       count(*) filter (live) as live_rows, count(*) filter (not live) as archived_rows
from judged
group by all
