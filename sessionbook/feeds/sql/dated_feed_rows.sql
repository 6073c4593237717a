-- The feed rows that have a trading day.
select * from $feed_union where dt is not null
