"""Measure a job's cluster resource usage from the task metrics in a dedicated event log.

While a job is measured, its Spark jobs are tagged and Spark writes job and stage events to a
scratch folder. No configuration is required, and other work in the Spark session is not counted.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from time import thread_time_ns
from uuid import uuid4

from pyspark.sql import SparkSession

from sessionbook.sources.files import ManagedFolder
from sessionbook.sources.scratch import get_shared_folder

# Excluded to keep the log small. Stage events already aggregate the metrics of their tasks,
# including failed ones.
_UNUSED_EVENTS = [
    *(f"SparkListenerTask{suffix}" for suffix in ("Start", "GettingResult", "End")),
    *(
        f"org.apache.spark.sql.execution.ui.SparkListener{suffix}"
        for suffix in (
            "SQLExecutionStart",
            "SQLAdaptiveExecutionUpdate",
            "DriverAccumUpdates",
        )
    ),
]
_MAX_WAIT_MS = 600_000


@dataclass
class Usage:
    """Resource usage accumulated across all ``measuring`` blocks."""

    spark_jobs: int = 0
    # CPU time of the tasks on all executors, plus that of the Python thread that submitted them.
    cpu_ns: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0

    @contextmanager
    def measuring(self, spark: SparkSession) -> Iterator["Usage"]:
        """Track work submitted within the block by this thread and threads that inherit from it."""
        job_tag = f"usage-{uuid4().hex}"
        start_cpu_ns = thread_time_ns()
        with ExitStack() as stack:
            log_folder = ManagedFolder(spark, get_shared_folder(spark), "events")
            stack.callback(log_folder.remove)
            listener = _start_event_log(spark, log_folder.uri, job_tag)
            stack.callback(
                lambda: self._add(
                    log_folder.read_text(job_tag).splitlines(), job_tag, start_cpu_ns
                )
            )
            stack.callback(_stop_event_log, spark, listener)
            spark.sparkContext.addJobTag(job_tag)
            stack.callback(spark.sparkContext.removeJobTag, job_tag)
            yield self

    def _add(self, log_lines: Iterable[str], job_tag: str, start_cpu_ns: int) -> None:
        tagged_stage_ids = set()
        for event in map(json.loads, log_lines):
            if event["Event"] == "SparkListenerJobStart":
                if job_tag in event.get("Properties", {}).get(
                    "spark.job.tags", ""
                ).split(","):
                    tagged_stage_ids.update(event["Stage IDs"])
                    self.spark_jobs += 1
            elif event["Event"] == "SparkListenerStageCompleted":
                if event["Stage Info"]["Stage ID"] in tagged_stage_ids:
                    self._add_stage(event["Stage Info"]["Accumulables"])
        self.cpu_ns += thread_time_ns() - start_cpu_ns

    def _add_stage(self, metrics: Iterable[dict]) -> None:
        def sum_metrics(*names: str) -> int:
            qualified_names = [f"internal.metrics.{name}" for name in names]
            return sum(
                metric["Value"]
                for metric in metrics
                if metric.get("Name") in qualified_names
            )

        self.cpu_ns += sum_metrics("executorCpuTime", "executorDeserializeCpuTime")
        self.rows_read += sum_metrics("input.recordsRead")
        self.rows_shuffled += sum_metrics("shuffle.write.recordsWritten")


def _start_event_log(spark: SparkSession, log_dir: str, name: str):
    """Attach Spark's ``EventLoggingListener``, which runs in the JVM without Python callbacks."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.includeTaskMetricsAccumulators", "true")
        .set("spark.eventLog.excludedPatterns", ",".join(_UNUSED_EVENTS))
    )
    uri = jvm.org.apache.hadoop.fs.Path(log_dir).toUri()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        name, jvm.scala.Option.empty(), uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().addToEventLogQueue(listener)
    return listener


def _stop_event_log(spark: SparkSession, log) -> None:
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty(_MAX_WAIT_MS)
    sc.removeSparkListener(log)
    log.stop()
