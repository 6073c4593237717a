-- Bond sessions that never had a maturity, by their activity.
select securityid, boardid, tradingsession, id_iss,
       max(dt) as max_dayoftrade,
       max(lasttradedate) as max_lasttradedate,
       ($run_day - max(dt))::int as silent_days,
       ($run_day - max(lasttradedate))::int as idle_days,
       case when max(dt) < $silent_before then 'silent'
            when max(lasttradedate) is null then 'never_traded'
            when max(lasttradedate) < $silent_before then 'idle'
            else 'active' end as activity
from $dated_feed_rows
where asset_class = 'bond'
group by securityid, boardid, tradingsession, id_iss
having count(matdate) = 0
