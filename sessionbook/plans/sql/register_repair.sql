-- The register after a repair, with each row's faults and its number of archived copies.
with sources as (
    select * from $session_sources
    qualify count(*) over (partition by securityid, boardid, tradingsession, id_iss) = 1
),
repairs as (
    select t.id, s.matdate, s.max_dayoftrade, s.end_session_date,
           least(t.begin_session_date, s.begin_session_date) as begin_session_date,
           concat_ws(',',
               if(t.begin_session_date <= s.begin_session_date, null, 'begin'),
               if(t.max_dayoftrade <= s.max_dayoftrade, null, 'last_day'),
               if((t.matdate is null) = (s.matdate is null), null, 'maturity')) as reasons
    from session_register t join sources s on $same_session
    where reasons != ''
)
select t.* replace (
           if(reasons is null, t.matdate, r.matdate) as matdate,
           if(reasons is null, t.begin_session_date, r.begin_session_date) as begin_session_date,
           if(reasons is null, t.end_session_date, r.end_session_date) as end_session_date,
           if(reasons is null, t.max_dayoftrade, r.max_dayoftrade) as max_dayoftrade,
           if(reasons is null, t.update_date, $run_time) as update_date),
       reasons,
       (select count(*) from session_history h where h.register_id = t.id)
           + (reasons is not null)::int as archived_copies
from $stored_register t left join repairs r on r.id = t.id
