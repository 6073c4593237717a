-- The row counts of the four steps of the daily run.
with bonds as $bond_session_source, shares as $share_session_source, after_bonds as $bond_merge,
n as (
    select (select count(*) from bonds) as bond_keys,
           (select count(*) from shares) as share_keys,
           (select count(*) from bonds s semi join session_register t on $same_session)
               as old_bonds,
           (select count(*) from shares s semi join session_register t on $same_session)
               as old_shares,
           (select count(*) from shares s semi join after_bonds t on $same_session) as met_shares,
           (select count(*) from $bond_history_capture) as bond_copies,
           (select count(*) from $share_history_capture) as share_copies,
           (select count(*) from session_history) as history
)
select 1 as step_no, 'bond_history' as step_name, bond_keys as source_rows,
       old_bonds as matched_rows, bond_copies as inserted_rows, history + bond_copies as rows_after
from n
union all
select 2, 'share_history', share_keys, old_shares, share_copies,
       history + bond_copies + share_copies
from n
union all
select 3, 'bond_merge', bond_keys, old_bonds, bond_keys - old_bonds,
       (select count(*) from after_bonds)
from n
union all
select 4, 'share_merge', share_keys, met_shares, share_keys - met_shares,
       (select count(*) from $daily_actualization)
from n
