-- Why register row t is stamped when it meets session s.
case
    when s.max_lasttradedate > t.max_lasttradedate
      or s.listed_from > t.listed_from
      or s.listed_till > t.listed_till
      or [s.max_lasttradedate is null, s.listed_from is null, s.listed_till is null]
         != [t.max_lasttradedate is null, t.listed_from is null, t.listed_till is null] then 'dates'
    when t.matdate <> s.matdate then 'maturity'
    when t.max_dayoftrade < s.max_dayoftrade then 'new_day'
    when t.end_session_date is null and s.matdate < $run_day then 'matured'
    when t.end_session_date is null and s.matdate = $run_day then 'kept'
    when coalesce(s.matdate > $run_day, true) and t.end_session_date is null
     and t.max_dayoftrade = s.max_dayoftrade
        then if(s.max_dayoftrade < $silent_before, 'silent', 'kept')
    when coalesce(s.matdate > $run_day, true) and t.max_dayoftrade > s.max_dayoftrade
        then if($silent_before = if(t.end_session_date is null and s.matdate is not null,
                                    s.max_dayoftrade, t.max_dayoftrade), 'kept', 'shrunk')
    when t.is_traded <> s.is_traded then 'flag'
    else 'kept'
end
