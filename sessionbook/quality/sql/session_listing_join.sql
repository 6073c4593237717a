-- Every session key with each of its raw listing rows.
select s.*, l.is_traded, l.listed_from, l.listed_till,
       count(l.secid) over (
           partition by s.securityid, s.boardid, s.tradingsession, s.id_iss) as listing_rows
from (select distinct securityid, boardid, tradingsession, id_iss from $dated_feed_rows) s
left join board_listings l on l.secid = s.securityid and l.boardid = s.boardid
