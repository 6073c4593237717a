-- The faults that stop a first fill without cleaning, and the size of the register afterwards.
with first_days as (
    select feed, securityid, boardid, tradingsession, id_iss,
           count(*) as n, bool_or(reasons != '') as invalid
    from (
        select * from $checked_feed_rows
        where dt is not null
        qualify rank() over (
            partition by feed, securityid, boardid, tradingsession, id_iss order by dt) = 1)
    group by all
),
faults as (
    select feed, 'first_day_tie' as fault from first_days where n > 1
    union all
    select feed, 'several_feeds'
    from first_days s semi join first_days t on $same_session and s.feed != t.feed
    union all
    select feed, 'listing_repeated' from first_days s
    where (select count(*) from board_listings l
           where l.secid = s.securityid and l.boardid = s.boardid) > 1
    union all
    select feed, 'invalid_value' from first_days s
    where invalid or exists (
        from board_listings l
        where l.secid = s.securityid and l.boardid = s.boardid and abs(l.is_traded::bigint) > 9)
),
kinds as (
    select feed,
           unnest(['first_day_tie', 'several_feeds', 'listing_repeated', 'invalid_value']) as fault
    from unnest(['bond_main', 'bond_evening', 'share_main', 'share_morning', 'share_evening'])
        feeds(feed)
)
select k.*,
       (select count(*) from faults f where f.feed = k.feed and f.fault = k.fault) as faulty_keys,
       not exists (from faults) as published,
       (select count(*) from first_days where not exists (from faults)) as register_rows
from kinds k
