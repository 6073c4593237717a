-- The dated feed rows with the microseconds by which they missed the next day's run.
select *, epoch_us(loaded_at) - epoch_us(dt + interval 34 hours) as lateness
from $dated_feed_rows
