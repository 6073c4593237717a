-- The register after the first fill, without its ids.
with in_one_feed as (
    select securityid, boardid, tradingsession, id_iss
    from $valid_feed_rows
    group by all
    having count(distinct feed) = 1
)
select null::bigint as id, s.* exclude (asset_class),
       $run_time as add_date, $run_time as update_date
from $session_sources s
join in_one_feed t on $same_session
