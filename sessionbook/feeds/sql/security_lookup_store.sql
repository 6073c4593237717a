-- What the feeds, the register and the history hold of each security on each board.
with stored as (
    select feed as table_name, securityid, boardid, id_iss, dt as day from $feed_union
    union all
    select 'session_register', securityid, boardid, id_iss, max_dayoftrade from session_register
    union all
    select 'session_history', securityid, boardid, id_iss, max_dayoftrade from session_history
)
select table_name, securityid, boardid, count(*) as row_count,
       list_sort(list_distinct(list(id_iss))) as issue_ids,
       min(day) as first_day, max(day) as last_day
from stored
group by all
