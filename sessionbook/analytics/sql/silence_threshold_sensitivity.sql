-- The effect of each silence limit from 1 to 30 days on each board.
with days as (
    select *, dt - lag(dt) over (
               partition by asset_class, securityid, boardid, tradingsession, id_iss order by dt
           ) as gap
    from (select distinct asset_class, securityid, boardid, tradingsession, id_iss, dt
          from $dated_feed_rows)
),
sessions as (
    select asset_class, securityid, boardid, tradingsession, id_iss, silence_days,
           $run_day - max(dt) > silence_days as closed,
           count(*) filter (gap > silence_days) as returns
    from (select *, unnest(range(1, 31))::int as silence_days from days)
    group by asset_class, securityid, boardid, tradingsession, id_iss, silence_days
)
select asset_class, boardid, silence_days,
       count(*) as session_count,
       count(*) filter (closed) as closed_sessions,
       sum(returns)::bigint as reopenings,
       count(*) filter (returns > 0) as reopened_sessions
from sessions
group by all
