-- The changes of name, type and maturity between a session's published days.
with days as (
    select asset_class, securityid, boardid, tradingsession, id_iss, dt,
           [shortname, typecode, matdate::text] as today
    from $dated_feed_rows
    qualify row_number() over (
        partition by asset_class, securityid, boardid, tradingsession, id_iss, dt
        order by loaded_at desc, shortname desc nulls last, typecode desc nulls last,
                 matdate desc nulls last) = 1
),
paired as (
    select *, lag(dt) over w as previous_day, lag(today) over w as earlier
    from days
    window w as (partition by asset_class, securityid, boardid, tradingsession, id_iss order by dt)
),
compared as (
    select asset_class, securityid, boardid, tradingsession, id_iss, dt,
           unnest(['shortname', 'typecode', 'matdate']) as column_name, previous_day,
           unnest(earlier) as old_value, unnest(today) as new_value
    from paired
    where previous_day is not null
)
select * from compared where old_value is distinct from new_value
