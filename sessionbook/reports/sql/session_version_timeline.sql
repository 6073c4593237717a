-- The numbered versions of each register row with their periods.
select register_id, (row_number() over w)::int as version_no, history_id,
       lag(dt, 1, add_date) over w as valid_from, dt as valid_to,
       matdate, end_session_date, max_dayoftrade, is_traded
from $register_versions
window w as (partition by register_id order by dt nulls last, history_id)
