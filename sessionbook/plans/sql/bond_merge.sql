-- The register after the bond merge, without the ids of new rows.
with target as $stored_register, source as $bond_session_source
select t.* replace (
    greatest(t.max_lasttradedate, s.max_lasttradedate) as max_lasttradedate,
    greatest(t.listed_from, s.listed_from) as listed_from,
    greatest(t.listed_till, s.listed_till) as listed_till,
    if(t.max_dayoftrade < s.max_dayoftrade, s.max_dayoftrade, t.max_dayoftrade) as max_dayoftrade,
    if(t.matdate is null or s.matdate is null, t.matdate, s.matdate) as matdate,
    if(t.is_traded is null or s.is_traded is null, t.is_traded, s.is_traded) as is_traded,
    case when t.matdate = $run_day then null
         when t.matdate < $run_day then t.max_dayoftrade
         when s.matdate <= $run_day or t.max_dayoftrade is null then t.end_session_date
         when t.max_dayoftrade = s.max_dayoftrade
             then coalesce(t.end_session_date, s.end_session_date)
         else s.end_session_date end as end_session_date,
    if($stamp_reason = 'kept', t.update_date, $run_time) as update_date)
from target t
join source s on $same_session
union all
select * from $unmatched_rows
