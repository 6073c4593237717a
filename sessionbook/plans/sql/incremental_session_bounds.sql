-- The session bounds over all rows, compared with those of a week before the run.
with week_old as (
    with deliveries as (
        select * from $valid_feed_rows where loaded_at <= $run_time - interval 168 hours)
    select * from $bounds_of_deliveries
),
complete as (
    with deliveries as $valid_feed_rows
    select * from $bounds_of_deliveries
)
select s.*,
       case when t.asset_class is null then 'new'
            when s is distinct from t then 'changed'
            else 'same' end as state_change
from complete s
left join week_old t on $same_session and t.asset_class = s.asset_class
