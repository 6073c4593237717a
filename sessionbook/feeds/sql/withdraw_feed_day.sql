-- Bond sessions whose bounds move when the main feed loses the day before yesterday.
with marked as (
    select *, feed = 'bond_main' and dt = $run_day - 2 as removed
    from $dated_feed_rows
    where asset_class = 'bond'
)
select securityid, boardid, tradingsession, id_iss,
       min(dt) as old_begin,
       min(case when not removed then dt end) as new_begin,
       max(dt) as old_last_day,
       max(case when not removed then dt end) as new_last_day,
       max(lasttradedate) as old_last_deal,
       max(case when not removed then lasttradedate end) as new_last_deal,
       count(*) filter (removed) as removed_rows
from marked
group by all
having old_begin is distinct from new_begin
    or old_last_day is distinct from new_last_day
    or old_last_deal is distinct from new_last_deal
