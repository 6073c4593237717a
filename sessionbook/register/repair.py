"""Reconcile the register with the feeds to fix values that the merge rules never correct."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    first,
    least,
    lit,
    nullif,
    struct,
    when,
)

from sessionbook.clock import RunClock
from sessionbook.functions.labels import all_matching_labels
from sessionbook.operators.joins import salted_join
from sessionbook.register.source import with_initial_end_date
from sessionbook.schemas import SESSION_KEY

_REPAIR_CHECKS = {
    "begin": "nvl(begin_session_date > fed.begin_session_date, true)",
    "last_day": "nvl(max_dayoftrade > fed.max_dayoftrade, true)",
    "maturity": "isnull(matdate) != isnull(fed.matdate)",
}
_OVERWRITTEN_COLUMNS = ("matdate", "max_dayoftrade", "end_session_date")


def plan_repair(register: DataFrame, bounds: DataFrame, clock: RunClock) -> DataFrame:
    """Return the repaired register, with ``reasons`` and the ``stored`` row set on repaired rows.

    Keys that appear in the feeds of both asset classes, or of neither, are left unchanged.
    """
    feed_values = (
        with_initial_end_date(bounds, clock)
        .groupBy(*SESSION_KEY)
        .agg(
            first(struct("begin_session_date", *_OVERWRITTEN_COLUMNS)).alias("fed"),
            count("*").alias("classes"),
        )
        .filter("classes = 1")
    )
    reasons = nullif(array_join(all_matching_labels(_REPAIR_CHECKS), ","), lit(""))
    flagged = salted_join(register, feed_values, SESSION_KEY, "left").withColumn(
        "reasons", when(col("fed").isNotNull(), reasons)
    )
    repairs = {
        **{name: col("fed")[name] for name in _OVERWRITTEN_COLUMNS},
        "begin_session_date": least("begin_session_date", "fed.begin_session_date"),
        "update_date": lit(clock.run_time),
    }
    needs_repair = col("reasons").isNotNull()
    updates = {
        name: when(needs_repair, value).otherwise(col(name))
        for name, value in repairs.items()
    }
    original_row = when(needs_repair, struct(*register.columns))
    return flagged.withColumns({**updates, "stored": original_row}).drop(
        "fed", "classes"
    )
