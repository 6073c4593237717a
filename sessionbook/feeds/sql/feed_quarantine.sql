-- The feed rows that break a rule.
select * exclude (asset_class) from $checked_feed_rows where reasons != ''
