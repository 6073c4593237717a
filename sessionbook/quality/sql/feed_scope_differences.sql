-- Sessions in several feeds, with their bounds per feed and per class.
select distinct feed, securityid, boardid, tradingsession, id_iss,
       min(dt) over in_feed as feed_first_day,
       max(dt) over in_feed as feed_last_day,
       min(dt) over in_class as class_first_day,
       max(dt) over in_class as class_last_day,
       count(distinct asset_class) over anywhere = 2 as in_both_classes
from $dated_feed_rows
window anywhere as (partition by securityid, boardid, tradingsession, id_iss),
       in_class as (partition by securityid, boardid, tradingsession, id_iss, asset_class),
       in_feed as (partition by securityid, boardid, tradingsession, id_iss, feed)
qualify count(distinct feed) over anywhere > 1
