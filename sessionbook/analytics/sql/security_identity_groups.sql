-- Each code with all the codes that it can reach through shared issue ids.
with recursive uses as (
    select securityid, id_iss, min(dt) as lo, max(dt) as hi from $valid_feed_rows group by all
),
reach(securityid, other) as (
    select securityid, securityid from uses
    union
    select r.securityid, b.securityid
    from reach r
    join uses a on a.securityid = r.other
    join uses b on b.id_iss = a.id_iss
)
select r.securityid, min(r.other) as group_id, count(distinct r.other) as group_size,
       min(u.lo) as first_day, max(u.hi) as last_day,
       first(r.other order by u.hi desc, r.other) as current_code
from reach r
join uses u on u.securityid = r.other
group by r.securityid
