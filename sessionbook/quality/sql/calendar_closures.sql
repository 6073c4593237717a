-- Silences of unmatured sessions, ended or not, during which their board was not published either.
with days as (
    select distinct asset_class, securityid, boardid, tradingsession, id_iss, dt,
           first_value(matdate) over (
               partition by asset_class, securityid, boardid, tradingsession, id_iss
               order by dt, loaded_at, shortname nulls last, typecode nulls last, matdate nulls last
           ) as maturity
    from $valid_feed_rows
),
silences as (
    select asset_class, boardid, dt as last_day,
           lead(dt) over (
               partition by asset_class, securityid, boardid, tradingsession, id_iss order by dt
           ) as next_day
    from days
    qualify coalesce(next_day, $run_day) between last_day + ($run_day - $silent_before + 1)::int
                                             and $run_day
        and (maturity is null or maturity > last_day + ($run_day - $silent_before + 1)::int)
)
select s.*, count(*) as session_count
from silences s
where not exists (
    from (select distinct asset_class, boardid, dt from days) b
    where b.asset_class = s.asset_class and b.boardid = s.boardid
      and b.dt > s.last_day and b.dt < coalesce(s.next_day, $run_day + 1))
group by all
