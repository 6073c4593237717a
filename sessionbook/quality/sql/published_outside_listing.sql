-- Feed rows of listed pairs on days that no listing period covers.
select securityid, boardid, count(*) as outside_rows, count(distinct dt)::int as outside_days,
       min(dt) as first_day, max(dt) as last_day
from $dated_feed_rows s
where exists (from board_listings l where l.secid = s.securityid and l.boardid = s.boardid)
  and not exists (
      from board_listings l
      where l.secid = s.securityid and l.boardid = s.boardid
        and (l.listed_from is null or l.listed_from <= s.dt)
        and (l.listed_till is null or l.listed_till >= s.dt))
group by all
