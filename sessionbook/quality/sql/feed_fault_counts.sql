-- The rows of each feed that break each rule.
select feed, reason, count(*) as row_count
from (select feed, unnest(string_split(reasons, ',')) as reason from $feed_quarantine)
group by all
