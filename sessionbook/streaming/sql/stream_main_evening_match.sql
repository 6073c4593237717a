-- Each evening bond publication with its earliest main publication within a day either way.
select e.securityid, e.boardid, e.dt, e.loaded_at,
       min(m.loaded_at) as main_loaded_at, count(m.loaded_at) > 0 as matched
from bond_evening e
left join bond_main m
  on m.securityid = e.securityid and m.boardid = e.boardid and m.dt = e.dt
 and m.loaded_at between e.loaded_at - interval 24 hours and e.loaded_at + interval 24 hours
where e.dt is not null
group by all
