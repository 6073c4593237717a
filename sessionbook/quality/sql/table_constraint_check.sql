-- The violations of each constraint of the register and the history.
with both_tables as (
    select 'session_register' as table_name, true as stored, * from session_register
    union all by name select 'session_history' as table_name, true as stored, * from session_history
    union all by name select unnest(['session_register', 'session_history']) as table_name
),
counts as (
    select table_name,
           count(stored) - count(id) as id_missing,
           count(stored) - count(securityid) as securityid_missing,
           count(stored) - count(boardid) as boardid_missing,
           count(stored) - count(id_iss) as id_iss_missing,
           count(stored) - count(add_date) as add_date_missing,
           count(stored) - count(update_date) as update_date_missing,
           count(*) filter (strlen(securityid) > 15) as securityid_wide,
           count(*) filter (strlen(boardid) > 10) as boardid_wide,
           count(*) filter (strlen(shortname) > 200) as shortname_wide,
           count(*) filter (strlen(typecode) > 25) as typecode_wide,
           count(*) filter (abs(id_iss::hugeint) >= 10_000_000_000) as id_iss_range,
           count(*) filter (abs(tradingsession::bigint) >= 10) as tradingsession_range,
           count(*) filter (abs(id::hugeint) >= 10_000_000_000) as id_range,
           count(*) filter (abs(is_traded::bigint) >= 10) as is_traded_range
    from both_tables
    group by table_name
)
select * from (unpivot counts on * exclude (table_name) into name constraint_name value violations)
union all
select 'session_register', 'repeated_key',
       count(*) - count(distinct (securityid, boardid, tradingsession, id_iss))
from session_register
union all
select 'session_history', 'register_id_missing', count(*) - count(register_id) from session_history
union all
select 'session_history', 'dt_missing', count(*) - count(dt) from session_history
union all
select 'session_history', 'register_id_range', count(*) from session_history
where abs(register_id::hugeint) >= 10_000_000_000
