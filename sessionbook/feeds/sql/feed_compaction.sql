-- The latest row of each feed, session and day.
select * exclude (asset_class),
       count(*) over w as source_rows,
       min(loaded_at) over w as first_loaded_at
from $feed_union
window w as (partition by feed, securityid, boardid, tradingsession, id_iss, dt)
qualify row_number() over (
    w order by loaded_at desc, lasttradedate desc nulls last, matdate desc nulls last,
               shortname desc nulls last, typecode desc nulls last) = 1
