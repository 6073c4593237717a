-- The stored values that the daily run changes.
with both_states as (
    select false as merged, * from $stored_register
    union all
    select true, * from $daily_actualization where id is not null
),
cells as (
    select id, merged, update_date,
           unnest(['end_session_date', 'matdate', 'max_dayoftrade', 'max_lasttradedate',
                   'is_traded', 'listed_from', 'listed_till']) as column_name,
           unnest([end_session_date::text, matdate::text, max_dayoftrade::text,
                   max_lasttradedate::text, is_traded::text, listed_from::text,
                   listed_till::text]) as content
    from both_states
),
compared as (
    select id, column_name,
           max(content) filter (not merged) as old_value,
           max(content) filter (merged) as new_value,
           bool_or(merged and update_date = $run_time) as stamped
    from cells
    group by id, column_name
)
select *, id in (select register_id from $daily_history_append where id is null) as archived
from compared
where old_value is distinct from new_value
