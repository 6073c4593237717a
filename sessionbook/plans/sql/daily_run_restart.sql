-- Both tables before and after the daily run. Every row has an id of its own.
with states as (
    select 'stopped' as moment, 'register' as table_name, end_session_date, update_date as stamp
    from session_register
    union all select 'stopped', 'history', end_session_date, dt from session_history
    union all select 'resumed', 'register', end_session_date, update_date from $daily_actualization
    union all select 'resumed', 'history', end_session_date, dt from $daily_history_append
),
readings as (
    select moment, unnest(['register', 'history']) as table_name
    from (values ('stopped'), ('resumed')) moments(moment)
)
select moment, table_name, count(stamp) as row_count, count(stamp) as distinct_ids,
       count(stamp) filter (end_session_date is null) as open_rows,
       count(*) filter (stamp = $run_time) as stamped_rows
from readings
left join states using (moment, table_name)
group by all
