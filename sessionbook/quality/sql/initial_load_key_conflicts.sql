-- Session keys that an uncleaned first fill would insert more than once.
with sessions as (
    select securityid, boardid, tradingsession, id_iss,
           count(distinct feed)::int as feed_count, count(*) as first_day_rows
    from $first_day_rows
    group by all
),
listed as (
    select s.*, (select count(*) from board_listings l
                 where l.secid = s.securityid and l.boardid = s.boardid) as listing_rows
    from sessions s
)
select *, first_day_rows * greatest(listing_rows, 1) as insert_rows
from listed
where insert_rows > 1
