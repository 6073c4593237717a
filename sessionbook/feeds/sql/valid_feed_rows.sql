-- The feed rows that the register can take.
select * exclude (reasons) from $checked_feed_rows where reasons = ''
