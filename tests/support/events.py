"""Read executed query plans, including writes and micro-batches, from the Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"
UNUSED_EVENTS = (
    *(
        f"SparkListener{kind}"
        for kind in ("TaskStart", "TaskEnd", "JobStart", "JobEnd")
    ),
    *(f"SparkListenerStage{kind}" for kind in ("Submitted", "Completed")),
    *(
        f"{_SQL_EVENT_PREFIX}{kind}"
        for kind in ("SQLAdaptiveExecutionUpdate", "DriverAccumUpdates")
    ),
)


class QueryEventLog:
    """Inspect the physical plans of queries started after this object was created."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        [self._log] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        self._start = self._size()

    def operators(self) -> str:
        """Return the distinct physical operator names as a space-separated string."""
        names = " ".join(sorted({node["nodeName"] for node in self._nodes()}))
        assert names
        return names

    def scans(self, column: str) -> list[str]:
        """Return the locations of file scans that read the column, excluding schema checks."""
        scans = (
            node["metadata"] for node in self._nodes() if "Location" in node["metadata"]
        )
        return [
            scan["Location"]
            for scan in scans
            if f"{column}:" in scan["ReadSchema"].replace("_" + column, "")
            and "absent column" not in scan["DataFilters"]
        ]

    def _size(self) -> int:
        self._context._jsc.sc().listenerBus().waitUntilEmpty()
        return self._log.stat().st_size

    def _nodes(self) -> Iterator[dict]:
        with self._log.open("rb") as log:
            log.seek(self._start)
            lines = log.read(self._size() - self._start).splitlines()
        nodes = [
            json.loads(line)["sparkPlanInfo"]
            for line in lines
            if b'"sparkPlanInfo"' in line
        ]
        while nodes:
            node = nodes.pop()
            nodes += node["children"]
            yield node
