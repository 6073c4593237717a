-- The register at the start of March 2022.
select * exclude (dt), update_date > timestamptz '2022-03-01 00:00:00+00' as stamped_later
from $register_versions
where dt is null or dt > timestamptz '2022-03-01 00:00:00+00'
qualify row_number() over (partition by register_id order by dt nulls last, history_id) = 1
    and add_date <= timestamptz '2022-03-01 00:00:00+00'
