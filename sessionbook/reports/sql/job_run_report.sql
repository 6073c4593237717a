-- Each scheduler run with its durations written as hours, minutes and seconds.
with runs as (
    select *,
           [printf('%s%02d:%02d:%02d', if(n < 0, '-', ''),
                   abs(n) // 3600, abs(n) // 60 % 60, abs(n) % 60)
            for n in [run_seconds, cpu_ms // 1000,
                      (epoch_us(actual_start_date) - epoch_us(req_start_date)) // 1_000_000]]
               as lengths
    from job_log
    join job_run_details using (log_id)
)
select log_id, owner, job_name,
       strftime(actual_start_date at time zone 'UTC', '%d-%m-%Y %H:%M:%S') as start_date,
       strftime(log_date at time zone 'UTC', '%d-%m-%Y %H:%M:%S') as end_date,
       status, additional_info, error_code, session_id,
       lengths[1] as run_duration,
       lengths[2] as cpu_used,
       (floor(epoch(actual_start_date)) - floor(epoch(req_start_date)))::bigint as delay_sec,
       lengths[3] as delay_run,
       rank() over (partition by owner, job_name order by log_date desc nulls first) as sort_rank
from runs
