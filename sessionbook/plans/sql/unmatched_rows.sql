-- The rows of "target" and "source" without a partner. New rows are left without an id.
select t.* from target t anti join source s on $same_session
union all
select null, s.*, $run_time, $run_time from source s anti join target t on $same_session
