-- Register rows stamped on the day before the run.
select *, rank() over (order by update_date desc) as sort_rank
from $stored_register
where (update_date at time zone 'UTC')::date = $run_day - 1
