-- Each scheduled job with its latest logged outcome.
select owner, job_name,
       strftime(start_date at time zone 'UTC', '%d-%m-%Y %H:%M:%S') as start_date,
       repeat_interval,
       strftime(last_start_date at time zone 'UTC', '%d-%m-%Y %H:%M:%S') as last_start_date,
       strftime(next_run_date at time zone 'UTC', '%d-%m-%Y %H:%M:%S') as next_run_date,
       enabled, run_count, failure_count,
       (select first(l.status order by l.log_date desc nulls last, l.log_id desc)
        from job_log l
        where l.owner = j.owner and l.job_name = j.job_name and l.status is not null) as last_status
from scheduler_jobs j
