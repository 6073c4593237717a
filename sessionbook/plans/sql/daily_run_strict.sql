-- The faults that stop a run without cleaning, and the sizes of the tables afterwards.
with first_days as (
    select asset_class, securityid, boardid, tradingsession, id_iss,
           count(*) as n, bool_or(reasons != '') as invalid
    from (
        select * from $checked_feed_rows
        where dt is not null
        qualify rank() over (
            partition by asset_class, securityid, boardid, tradingsession, id_iss order by dt) = 1)
    group by all
),
faults as (
    select asset_class, 'first_day_tie' as fault from first_days where n > 1
    union all
    select asset_class, 'listing_repeated' from first_days s
    where (select count(*) from board_listings l
           where l.secid = s.securityid and l.boardid = s.boardid) > 1
    union all
    select asset_class, 'invalid_value'
    from first_days s anti join session_register t on $same_session
    where invalid
),
kinds as (
    select asset_class, unnest(['first_day_tie', 'listing_repeated', 'invalid_value']) as fault
    from (values ('bond'), ('share')) classes(asset_class)
)
select k.*,
       (select count(*) from faults f
        where f.asset_class = k.asset_class and f.fault = k.fault) as faulty_keys,
       not exists (from faults) as published,
       (select count(*) from $daily_actualization
        where id is not null or not exists (from faults)) as register_rows,
       (select count(*) from $daily_history_append
        where id is not null or not exists (from faults)) as history_rows
from kinds k
