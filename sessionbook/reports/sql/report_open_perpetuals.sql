-- Recently updated open rows without a maturity.
select t.*,
       exists (from $feed_union s where s.asset_class = 'bond' and $same_session) as in_bond_feed
from $recently_updated_open_rows t
where t.matdate is null
