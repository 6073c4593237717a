-- The issues of each security and board with its listing rows.
with pairs as (
    select securityid, boardid,
           count(listed) as listing_rows,
           count(*) - count(listed) as feed_rows,
           count(distinct (is_traded, listed_from, listed_till)) filter (listed) as variants,
           count(*) filter (listed_till < listed_from) as inverted_rows
    from (
        select secid as securityid, * exclude (secid), true as listed from board_listings
        union all by name select securityid, boardid from $feed_union)
    group by all
),
issues as (
    select securityid, boardid,
           unnest([if(listing_rows > 1 and variants = 1, 'repeated', null),
                   if(variants > 1, 'conflicting', null),
                   if(inverted_rows > 0, 'inverted', null),
                   if(listing_rows = 0, 'unlisted', null),
                   if(feed_rows = 0, 'never_published', null)]) as issue,
           listing_rows, feed_rows
    from pairs
)
select * from issues where issue is not null
