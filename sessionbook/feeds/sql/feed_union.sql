-- All rows of the five feeds in one shape.
select feed, split_part(feed, '_', 1) as asset_class, securityid, boardid, tradingsession, id_iss,
       shortname, typecode, matdate, dt, lasttradedate, loaded_at
from (
    select 'bond_main' as feed, * from bond_main
    union all by name select 'bond_evening' as feed, * from bond_evening
    union all by name select 'share_main' as feed, * from share_main
    union all by name select 'share_morning' as feed, * from share_morning
    union all by name select 'share_evening' as feed, * from share_evening
)
