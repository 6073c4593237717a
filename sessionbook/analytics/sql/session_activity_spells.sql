-- The spells of publication of each session.
with days as (
    select *, dt - lag(dt) over (
               partition by securityid, boardid, tradingsession, id_iss order by dt) as gap
    from (select distinct securityid, boardid, tradingsession, id_iss, dt from $dated_feed_rows)
),
numbered as (
    select *, 1 + count(*) filter (gap > $run_day - $silent_before) over (w order by dt) as spell,
           max(dt) over w as final_day
    from days
    window w as (partition by securityid, boardid, tradingsession, id_iss)
)
select securityid, boardid, tradingsession, id_iss, spell::int as spell_no,
       min(dt) as first_day, max(dt) as last_day, count(*)::int as day_count,
       first(gap order by dt)::int as gap_days,
       bool_or(dt = final_day and dt >= $silent_before) as is_open
from numbered
group by all
