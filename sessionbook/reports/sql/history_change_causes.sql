-- Each history row with the next publication of its session and the state of its register row.
with followed as (
    select t.*,
           (select min(s.dt) from $feed_union s
            where $same_session and s.dt > t.max_dayoftrade) as next_day
    from session_history t
)
select h.id, h.register_id, h.next_day, (h.next_day - h.max_dayoftrade)::int as gap_days,
       case when r.id is null then 'missing'
            when r.end_session_date is null then 'open'
            else 'closed' end as current_state,
       coalesce(h.matdate <> r.matdate, false) as maturity_changed
from followed h
left join session_register r on r.id = h.register_id
