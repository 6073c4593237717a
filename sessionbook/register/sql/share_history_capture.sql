-- Register rows that the share feeds send to the history.
select t.id as register_id,
       t.* exclude (id) replace (null::date as matdate, null::date as max_lasttradedate),
       $run_time as dt
from $stored_register t
where t.end_session_date is not null
  and exists (
      select 1 from $valid_feed_rows s
      where s.asset_class = 'share' and $same_session and s.dt > t.max_dayoftrade)
