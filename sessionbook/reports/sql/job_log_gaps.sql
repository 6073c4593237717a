-- Runs that only the job log, or only the run details, know of.
select log_id, 'no_details' as issue, owner, job_name, status, log_date as known_at
from job_log anti join job_run_details using (log_id)
where status is not null
union all
select log_id, 'no_log_entry', null, null, null, actual_start_date
from job_run_details anti join job_log using (log_id)
