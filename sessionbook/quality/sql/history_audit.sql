-- The ways in which each history row does not fit the other stored rows.
with numbered as (
    select *, row_number() over (
               partition by register_id, securityid, boardid, tradingsession, id_iss, shortname,
                            typecode, matdate, begin_session_date, end_session_date,
                            max_lasttradedate, max_dayoftrade, is_traded, listed_from, listed_till,
                            add_date, update_date
               order by id) as copy_no
    from session_history
),
issues as (
    select t.id,
           unnest([if(t.copy_no > 1, 'archived_twice', null),
                   if(t.dt < t.update_date, 'archived_before_stamp', null),
                   if(s.id is null, 'orphan', null),
                   if(s.id is not null and not $same_session, 'other_session', null),
                   if(s.max_dayoftrade < t.max_dayoftrade, 'last_day_went_back', null)]) as issue,
           t.register_id, t.dt
    from numbered t
    left join session_register s on s.id = t.register_id
)
select * from issues where issue is not null
