-- The register with its key columns together.
select id, securityid, boardid, tradingsession, id_iss, shortname, typecode, matdate,
       begin_session_date, end_session_date, max_lasttradedate, max_dayoftrade,
       is_traded, listed_from, listed_till, add_date, update_date
from session_register
