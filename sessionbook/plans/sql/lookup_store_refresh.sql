with register as (select count(*) as stored from $daily_actualization),
history as (
    select count(*) - (select count(*) from session_history) as added, count(*) as stored
    from $daily_history_append
)
select 'session_register' as table_name, 'replaced' as action,
    stored as written_rows, stored as stored_rows
from register
union all select 'session_history', if(added > 0, 'extended', 'kept'), added, stored from history
union all select 'bond_main', 'kept', 0, count(*) from bond_main
union all select 'bond_evening', 'kept', 0, count(*) from bond_evening
union all select 'share_main', 'kept', 0, count(*) from share_main
union all select 'share_morning', 'kept', 0, count(*) from share_morning
union all select 'share_evening', 'kept', 0, count(*) from share_evening
