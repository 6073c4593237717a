-- The stretches of days, up to the day before the run, without a success of a daily job.
with entries as (
    select owner, job_name, (log_date at time zone 'UTC')::date as due_day, status
    from job_log
    join scheduler_jobs using (owner, job_name)
    where enabled = 'TRUE' and repeat_interval like 'FREQ=DAILY%' and log_date is not null
),
due as (
    select owner, job_name, unnest(range(min(due_day), $run_day, interval 1 day))::date as due_day
    from entries
    group by owner, job_name
),
missed as (
    select owner, job_name, due_day, count(status) as runs,
           due_day - (row_number() over (partition by owner, job_name order by due_day))::int
               as stretch
    from due
    left join entries using (owner, job_name, due_day)
    group by owner, job_name, due_day
    having count(*) filter (status = 'SUCCEEDED') = 0
)
select owner, job_name, min(due_day) as first_day, max(due_day) as last_day,
       count(*)::int as missed_days, sum(runs)::bigint as failed_runs
from missed
group by owner, job_name, stretch
