"""Reports on this library's own jobs, based only on their run log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from sessionbook.functions.times import next_run_time, seconds_between
from sessionbook.schemas import JOB_KEY

# Error code reported for failed runs; successful runs report 0.
FAILURE_CODE = 20_001


def run_history(log: DataFrame) -> DataFrame:
    """Return every run with its delay, resource usage and cumulative job counters, newest first."""
    cumulative_window = Window.partitionBy(*JOB_KEY).orderBy("started_at")
    is_failed = col("status") == "FAILED"
    runs = log.select(
        *JOB_KEY,
        row_number().over(cumulative_window).alias("run_no"),
        col("run_time").alias("start_date"),
        seconds_between("planned_time", "run_time").alias("delay_sec"),
        "status",
        *_error_columns(),
        count("*").over(cumulative_window).alias("run_count"),
        count_if(is_failed).over(cumulative_window).alias("failure_count"),
        next_run_time("run_time").alias("next_run_date"),
        "register_rows",
        "open_rows",
        "history_rows",
        "started_at",
        "run_kind",
        "batches",
        (col("run_ms") / 1_000).alias("run_seconds"),
        (col("cpu_ms") / 1_000).alias("cpu_seconds"),
        "session_id",
        "limit_breaches",
    )
    return runs.orderBy(desc("started_at"))


def run_status(log: DataFrame) -> DataFrame:
    """Return each job's counters, next run time and latest run status."""
    latest_run_no = F.max("run_no").over(Window.partitionBy(*JOB_KEY))
    return (
        run_history(log)
        .withColumn("latest", latest_run_no)
        .filter("run_no = latest")
        .selectExpr(
            *JOB_KEY,
            "start_date as last_start_date",
            "next_run_date",
            "run_count",
            "failure_count",
            "status as last_status",
            "run_kind as last_run_kind",
            "batches as last_batches",
            "run_seconds as last_run_seconds",
        )
    )


def summarize_run_usage(log: DataFrame) -> DataFrame:
    """Return every run with its inserted and archived counts and resource usage, newest first."""
    runs = log.select(
        *JOB_KEY,
        row_number()
        .over(Window.partitionBy(*JOB_KEY).orderBy("started_at"))
        .alias("run_no"),
        "run_kind",
        "run_time",
        "status",
        *_error_columns(),
        "inserted_rows",
        "archived_rows",
        "run_ms",
        "cpu_ms",
        "session_id",
        "spark_jobs",
        "rows_read",
        "rows_shuffled",
        "batches",
        "scanned_feed_rows",
        "slowest_batch_ms",
        "started_at",
    )
    return runs.orderBy(desc("started_at"))


def _error_columns() -> tuple[Column, Column]:
    error_code = when(col("status") == "FAILED", FAILURE_CODE).otherwise(0)
    return error_code.alias("error_code"), col("error").alias("error_text")
