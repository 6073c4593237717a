-- Sessions that the merge and a rebuild end differently.
select s.asset_class, s.securityid, s.boardid, s.tradingsession, s.id_iss,
       t.end_session_date as merged_end,
       s.end_session_date as rebuilt_end,
       case when merged_end is null then 'merged_open'
            when rebuilt_end is null then 'merged_closed'
            else 'other_day' end as drift,
       (rebuilt_end - merged_end)::int as days_apart
from $session_sources s
join $daily_actualization t on $same_session
where t.end_session_date is distinct from s.end_session_date
