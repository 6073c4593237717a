-- The sessions of both classes with their listing facts and ends.
with deliveries as $valid_feed_rows,
facts as (
    select secid as securityid, boardid, max(is_traded) as is_traded,
           max(listed_from) as listed_from, max(listed_till) as listed_till
    from board_listings
    group by all
)
select asset_class, securityid, boardid, tradingsession, id_iss, shortname, typecode, matdate,
       begin_session_date,
       if(matdate < $run_day
          or (matdate is distinct from $run_day and max_dayoftrade < $silent_before),
          max_dayoftrade, null) as end_session_date,
       max_lasttradedate, max_dayoftrade, is_traded, listed_from, listed_till
from $bounds_of_deliveries
left join facts using (securityid, boardid)
