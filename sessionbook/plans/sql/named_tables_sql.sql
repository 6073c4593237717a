-- The rows of register and history by the day of their stamp, before and after the daily run.
with stored as (
    select 'before' as moment, 'register' as table_name, * from session_register
    union all by name
    select 'before' as moment, 'history' as table_name, * from session_history
    union all by name
    select 'after' as moment, 'register' as table_name, * from $daily_actualization
    union all by name
    select 'after' as moment, 'history' as table_name, * from $daily_history_append
)
select moment, table_name, timezone('UTC', update_date)::date as update_day,
       count(*) as row_count, count(*) - count(end_session_date) as open_rows,
       count(distinct securityid) as security_count,
       if(table_name = 'register', 17, 19) as described_columns
from stored
group by moment, table_name, update_day
