-- The contradictions within each register row.
with issues as (
    select id,
           unnest([
               if(begin_session_date is null, 'no_begin', null),
               if(max_dayoftrade is null, 'no_last_day', null),
               if(max_lasttradedate < begin_session_date, 'begin_after_last_deal', null),
               if(end_session_date < begin_session_date, 'end_before_begin', null),
               if(end_session_date <> max_dayoftrade, 'end_not_last_day', null),
               if(update_date < add_date, 'updated_before_added', null),
               if(end_session_date is null and matdate < $run_day, 'open_after_maturity', null),
               if(end_session_date is null and is_traded = 0, 'open_not_traded', null)]) as issue,
           securityid, boardid, tradingsession, id_iss
    from session_register
)
select * from issues where issue is not null
