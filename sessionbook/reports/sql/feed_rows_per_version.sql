-- The feed rows that arrived during each stored version of their session.
with assigned as (
    select s.*,
           (select first(t.id order by t.dt, t.id) from session_history t
            where $same_session and t.dt >= s.loaded_at) as history_id,
           (select min(t.id) from session_register t where $same_session) as register_id
    from $feed_union s
)
select securityid, boardid, tradingsession, id_iss,
       case when history_id is not null then 'history'
            when register_id is not null then 'register'
            else 'none' end as origin,
       coalesce(history_id, register_id) as version_id,
       count(*) as feed_rows, min(dt) as first_day, max(dt) as last_day
from assigned
group by all
