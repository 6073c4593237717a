-- Each feed on each day that any feed has.
with calendar as (
    select unnest(['bond_main', 'bond_evening', 'share_main', 'share_morning', 'share_evening'])
               as feed, dt
    from (select distinct dt from $dated_feed_rows)
),
delivered as (
    select feed, dt, count(*) as n, count(*) filter (lateness > 0) as late,
           count(distinct (securityid, boardid, tradingsession, id_iss)) as sessions
    from $feed_rows_with_lateness
    group by all
)
select c.feed, c.dt, coalesce(d.n, 0) as row_count, coalesce(d.sessions, 0) as key_count,
       coalesce(d.late, 0) as late_rows, p.sessions as previous_keys,
       case when d.n is null then 'missing'
            when d.sessions < p.sessions / 2 then 'short'
            else 'ok' end as verdict
from calendar c
left join delivered d on d.feed = c.feed and d.dt = c.dt
asof left join delivered p on p.feed = c.feed and p.dt < c.dt
