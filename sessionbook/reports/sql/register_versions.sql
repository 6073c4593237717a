-- Every history row and register row as a version of a register row.
select id as register_id, null::bigint as history_id, * exclude (id) from $stored_register
union all by name
select id as history_id, * exclude (id) from session_history
