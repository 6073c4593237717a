-- The register "target" after the share merge, without the ids of new rows.
with source as $share_session_source
select t.* replace (
    greatest(t.listed_from, s.listed_from) as listed_from,
    greatest(t.listed_till, s.listed_till) as listed_till,
    if(t.max_dayoftrade < s.max_dayoftrade, s.max_dayoftrade, t.max_dayoftrade) as max_dayoftrade,
    if(t.is_traded is null or s.is_traded is null, t.is_traded, s.is_traded) as is_traded,
    if(t.max_dayoftrade is null, t.end_session_date, s.end_session_date) as end_session_date,
    if($stamp_reason = 'kept', t.update_date, $run_time) as update_date)
from target t
join source s on $same_session
union all
select * from $unmatched_rows
