-- The rows of each session's first day in each feed.
select * exclude (asset_class), count(*) over w as tied_rows
from $dated_feed_rows
window w as (partition by feed, securityid, boardid, tradingsession, id_iss order by dt)
qualify rank() over w = 1
