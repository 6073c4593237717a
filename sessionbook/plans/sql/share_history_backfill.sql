-- A history row for each past pause of a share session that the history does not record yet.
with days as (
    select distinct securityid, boardid, tradingsession, id_iss, dt
    from $valid_feed_rows
    where feed like 'share%' and dt < $run_day
),
pauses as (
    select *, lead(dt) over (
               partition by securityid, boardid, tradingsession, id_iss order by dt) as back
    from days
    qualify back - dt > $run_day - $silent_before
)
select null::bigint as id, t.id as register_id, t.securityid, t.boardid, t.tradingsession, t.id_iss,
       t.shortname, t.typecode, t.begin_session_date, s.dt as end_session_date,
       s.dt as max_dayoftrade, t.add_date,
       timezone('UTC', s.dt + ($run_day - $silent_before + 1)::int + time '10:00') as update_date,
       timezone('UTC', s.back + 1 + time '10:00') as dt
from session_register t
join pauses s on $same_session
where s.back <= t.max_dayoftrade
  and not exists (from session_history h where h.register_id = t.id and h.end_session_date = s.dt)
