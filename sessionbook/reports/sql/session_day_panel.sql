-- Each register row on each trading day of its life, with its latest publication and deal by then.
with trading_days as (
    select distinct calendar_day as trading_day from trading_calendar
    where day_kind = 'trading' and calendar_day < $run_day
),
publications as (
    select distinct securityid, boardid, tradingsession, id_iss, dt, lasttradedate
    from $valid_feed_rows
),
panel as (
    select t.id, t.securityid, t.boardid, t.tradingsession, t.id_iss, trading_day,
           max(s.dt) is not distinct from trading_day as published,
           max(s.dt) as last_published, max(s.lasttradedate) as last_deal
    from session_register t
    join trading_days
        on trading_day between t.begin_session_date and coalesce(t.end_session_date, $run_day)
    left join publications s on $same_session and s.dt <= trading_day
    group by t.id, t.securityid, t.boardid, t.tradingsession, t.id_iss, trading_day
)
select *,
       if(last_published is null, null, (
           select count(*) from trading_days d
           where d.trading_day > last_published and d.trading_day <= panel.trading_day
       )) as missed_days
from panel
