-- Register rows whose maturity is not the latest published one.
with latest as (
    select * from $dated_feed_rows
    where asset_class = 'bond'
    qualify row_number() over (
        partition by securityid, boardid, tradingsession, id_iss
        order by dt desc, loaded_at desc, matdate desc nulls last) = 1
)
select t.id, t.matdate as stored_matdate, s.matdate as latest_matdate, s.dt as latest_day,
       case when t.matdate is null then 'now_dated'
            when s.matdate is null then 'now_perpetual'
            when s.matdate > t.matdate then 'extended'
            else 'shortened' end as drift,
       coalesce(t.matdate < $run_day, false) and coalesce(s.matdate >= $run_day, true)
           as wrongly_matured
from session_register t
join latest s on $same_session
where t.matdate is distinct from s.matdate
