"""Reports on the scheduler's catalog and log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from sessionbook.functions.times import (
    format_duration,
    format_timestamp,
    seconds_between,
    utc_day,
)
from sessionbook.operators.hot_keys import find_hot_keys
from sessionbook.operators.ranking import rank_by_number
from sessionbook.schemas import JOB_KEY


def filter_by_job(df: DataFrame, owner: str | None, job_name: str | None) -> DataFrame:
    """Filter rows by owner, job name or both. None disables the corresponding filter."""
    for column, value in zip(JOB_KEY, (owner, job_name)):
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def get_job_status(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each job's schedule and counters with the status of its latest logged run."""
    latest_status = (
        log.filter("status is not null")
        .groupBy(*JOB_KEY)
        .agg(max_by("status", struct("log_date", "log_id")).alias("last_status"))
    )
    return jobs.join(latest_status, list(JOB_KEY), "left").select(
        *JOB_KEY,
        format_timestamp("start_date").alias("start_date"),
        "repeat_interval",
        format_timestamp("last_start_date").alias("last_start_date"),
        format_timestamp("next_run_date").alias("next_run_date"),
        "enabled",
        "run_count",
        "failure_count",
        "last_status",
    )


def get_job_runs(log: DataFrame, details: DataFrame) -> DataFrame:
    """Return each run's status, duration, CPU time and start delay, ranked newest first per job."""
    end_micros = unix_micros("log_date")
    hot_keys = find_hot_keys(log, JOB_KEY)
    runs = log.join(details, "log_id")
    runs = rank_by_number(
        runs, end_micros, "sort_rank", JOB_KEY, descending=True, hot=hot_keys
    )
    return runs.select(
        "log_id",
        *JOB_KEY,
        format_timestamp("actual_start_date").alias("start_date"),
        format_timestamp("log_date").alias("end_date"),
        "status",
        "additional_info",
        "error_code",
        "session_id",
        format_duration(col("run_seconds")).alias("run_duration"),
        format_duration(expr("cpu_ms div 1000")).alias("cpu_used"),
        expr(
            "unix_seconds(actual_start_date) - unix_seconds(req_start_date) as delay_sec"
        ),
        format_duration(seconds_between("req_start_date", "actual_start_date")).alias(
            "delay_run"
        ),
        "sort_rank",
    )


def find_unmatched_runs(log: DataFrame, details: DataFrame) -> DataFrame:
    """Return the runs found in only one of the two logs, which ``get_job_runs`` therefore omits."""
    run_starts = details.selectExpr("log_id", "actual_start_date", "true as detailed")
    return (
        log.selectExpr("*", "true as logged")
        .join(run_starts, "log_id", "full")
        .filter("logged is null or (detailed is null and status is not null)")
        .selectExpr(
            "log_id",
            "if(logged, 'no_details', 'no_log_entry') as issue",
            *JOB_KEY,
            "status",
            "coalesce(log_date, actual_start_date) as known_at",
        )
    )


def find_missed_periods(
    jobs: DataFrame, log: DataFrame, last_due_day: date
) -> DataFrame:
    """Find the date ranges in which an enabled daily job had no successful run.

    A job is due from its first log entry. Ranges are derived from the gaps between successful
    days, so days without log entries never have to be generated.
    """
    daily_jobs = jobs.filter(
        "enabled = 'TRUE' and startswith(repeat_interval, 'FREQ=DAILY')"
    )
    daily_status = (
        log.groupBy(*JOB_KEY, utc_day("log_date").alias("day"))
        .agg(
            expr("any(status <=> 'SUCCEEDED') as succeeded"),
            count("status").alias("runs"),
        )
        .filter(col("day") <= last_due_day)
        .join(daily_jobs, list(JOB_KEY), "left_semi")
    )
    job_window = Window.partitionBy(*JOB_KEY)
    last_success = F.max(when(col("succeeded"), col("day"))).over(
        job_window.orderBy("day")
    )
    next_success = lead("last_success").over(job_window.orderBy("last_success"))
    return (
        daily_status.withColumn("last_success", last_success)
        .groupBy(*JOB_KEY, "last_success")
        .agg(
            expr("coalesce(last_success + 1, min(day)) as first_day"),
            expr("sum(if(succeeded, 0, runs)) as failed_runs"),
        )
        .withColumn("last_day", coalesce(next_success - 1, lit(last_due_day)))
        .filter("first_day <= last_day")
        .selectExpr(
            *JOB_KEY,
            "first_day",
            "last_day",
            "datediff(last_day, first_day) + 1 as missed_days",
            "failed_runs",
        )
    )
