-- Open register rows stamped after the start of the day before yesterday.
select *
from $stored_register
where end_session_date is null and update_date at time zone 'UTC' > ($run_day - 2)::timestamp
