-- Securities that left one board and arrived on another within the silence limit.
with stays as (
    select securityid, boardid, min(dt) as lo, max(dt) as hi
    from $dated_feed_rows
    where securityid <> '' and boardid <> ''
    group by all
)
select a.securityid, a.boardid as from_board, b.boardid as to_board,
       a.hi as left_on, b.lo as arrived_on, (b.lo - a.hi)::int as gap_days
from stays a
join stays b on a.securityid = b.securityid and a.boardid <> b.boardid
where a.hi < $silent_before and b.lo - a.hi between 1 and $run_day - $silent_before
