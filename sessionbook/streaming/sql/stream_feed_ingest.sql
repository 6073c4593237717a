-- The rows of each feed and day that are stored, quarantined and dropped as repeats.
with copies as (select *, count(*) as n from $checked_feed_rows group by all)
select feed, dt,
       count(*) filter (reasons = '') as stored_rows,
       sum(if(reasons = '', 0, n))::bigint as quarantined_rows,
       sum(if(reasons = '', n - 1, 0))::bigint as repeated_rows
from copies
group by all
