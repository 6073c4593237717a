-- The sessions that begin, end and run on each day with a begin or an end.
with sessions as (
    select boardid, tradingsession, begin_session_date as lo, end_session_date as hi
    from session_register
    where lo is not null and (hi is null or hi >= lo)
),
days as (
    select boardid, tradingsession, lo as calendar_day from sessions
    union select boardid, tradingsession, hi from sessions where hi is not null
)
select d.*,
       count(*) filter (s.lo = d.calendar_day) as begun,
       count(*) filter (s.hi = d.calendar_day) as ended,
       count(*) as running
from days d
join sessions s on s.boardid = d.boardid and s.tradingsession is not distinct from d.tradingsession
where s.lo <= d.calendar_day and (s.hi is null or s.hi >= d.calendar_day)
group by all
