"""Collect row counts during a write to avoid a second scan."""

from collections.abc import Callable, Mapping
from time import monotonic
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

Written = TypeVar("Written")

_MAX_WAIT_SECONDS = 60


def write_with_counts(
    df: DataFrame,
    conditions: Mapping[str, str],
    write_fn: Callable[[DataFrame], Written],
) -> tuple[Written, dict[str, int]]:
    """Write ``df`` with ``write_fn`` and return its result and the row count per named condition.

    ``write_fn`` must not shuffle: Spark counts a retried task exactly once only in the final stage.
    """
    observation = Observation()
    count_exprs = [
        expr(f"count_if({condition}) as {name}")
        for name, condition in conditions.items()
    ]
    result = write_fn(df.observe(observation, *count_exprs))
    return result, (
        observation.get
        if _wait_for_observation(observation)
        else df.agg(*count_exprs).first().asDict()
    )


def _wait_for_observation(observation: Observation) -> bool:
    """Poll for a completed write's metrics until the timeout, and return whether they arrived.

    They may never arrive: Spark prunes the observation along with any input it finds to be empty,
    and drops the metrics event if the listener bus falls too far behind.
    """
    deadline = monotonic() + _MAX_WAIT_SECONDS
    while (row := observation._jo.getRowOrEmpty()).isEmpty():
        if monotonic() > deadline:
            return False
    return row.get().length() > 0
