-- Recently updated open rows that have just matured or will.
select *, rank() over (order by matdate) as sort_rank
from $recently_updated_open_rows
where matdate > $run_day - 5
