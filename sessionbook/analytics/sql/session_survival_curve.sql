-- The Kaplan-Meier curve of each board.
with sessions as (
    select boardid, end_session_date is not null as closed,
           (coalesce(end_session_date, $run_day) - begin_session_date)::int as duration_days
    from session_register
    where duration_days >= 0
),
steps as (
    select boardid, duration_days,
           (select count(*) from sessions s
            where s.boardid = e.boardid and s.duration_days >= e.duration_days) as at_risk,
           count(*) as ended
    from sessions e
    where closed
    group by boardid, duration_days
)
select *,
       product(1 - ended / at_risk) over (partition by boardid order by duration_days) as survival
from steps
