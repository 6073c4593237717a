-- Every feed row with the rules that it breaks.
select *,
       concat_ws(',',
           case when securityid is null or securityid = '' then 'securityid_missing' end,
           case when boardid is null or boardid = '' then 'boardid_missing' end,
           case when id_iss is null then 'id_iss_missing' end,
           case when dt is null then 'dt_missing' end,
           case when strlen(securityid) > 15 then 'securityid_wide' end,
           case when strlen(boardid) > 10 then 'boardid_wide' end,
           case when strlen(shortname) > 200 then 'shortname_wide' end,
           case when strlen(typecode) > 25 then 'typecode_wide' end,
           case when abs(id_iss::hugeint) >= 10_000_000_000 then 'id_iss_range' end,
           case when abs(tradingsession::bigint) >= 10 then 'tradingsession_range' end
       ) as reasons
from $feed_union
