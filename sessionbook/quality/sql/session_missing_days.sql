-- The days of its board that each session skipped.
with present as (
    select distinct feed, securityid, boardid, tradingsession, id_iss, dt from $dated_feed_rows
),
spans as (
    select feed, securityid, boardid, tradingsession, id_iss,
           min(dt) as lo, max(dt) as hi, list(dt) as days
    from present
    group by all
),
expected as (
    select s.* exclude (lo, hi, days), b.dt, list_contains(s.days, b.dt) as published,
           count(*) over w as expected_days,
           count(*) filter (list_contains(s.days, b.dt)) over (w order by b.dt) as run_no
    from spans s
    join (select distinct feed, boardid, dt from present) b
      on b.feed = s.feed and b.boardid = s.boardid and b.dt between s.lo and s.hi
    window w as (partition by s.feed, s.securityid, s.boardid, s.tradingsession, s.id_iss)
),
runs as (
    select * exclude (dt, published), count(*) as n, min(dt) as run_from
    from expected
    where not published
    group by all
)
select feed, securityid, boardid, tradingsession, id_iss, expected_days::int as expected_days,
       sum(n)::int as missing_days, max(n)::int as longest_run,
       first(run_from order by n desc, run_from) as run_from
from runs
group by all
