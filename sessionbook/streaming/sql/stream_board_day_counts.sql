-- The rows of each board and day, by the state of their listing.
with checked as (
    select s.*,
           exists (from board_listings l
                   where l.secid = s.securityid and l.boardid = s.boardid) as listed,
           exists (from board_listings l
                   where l.secid = s.securityid and l.boardid = s.boardid and l.is_traded = 1)
               as traded
    from $dated_feed_rows s
)
select boardid, dt, count(*) as row_count,
       count(*) filter (not listed) as unlisted_rows,
       count(*) filter (listed and not traded) as not_traded_rows,
       max(loaded_at) as last_loaded_at
from checked
group by all
