-- Rows t and s have the same session key.
t.securityid is not distinct from s.securityid
and t.boardid is not distinct from s.boardid
and t.tradingsession is not distinct from s.tradingsession
and t.id_iss is not distinct from s.id_iss
